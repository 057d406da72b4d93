-- uses: stream_web_event_dedup
WITH visits AS (
    SELECT
        session_id, contact_id, type_evenement, contexte_page AS page, lower(trim(contexte_utm_source, ' ')) AS origin,
        try_strptime(regexp_extract(horodatage, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$'), '%Y-%m-%dT%H:%M:%S') AS seen_at,
        if(origin = 'emial', 'email', origin) AS tag
    FROM stream_web_event_dedup WHERE session_id IS NOT NULL
), landings AS (
    SELECT session_id, page AS page_entree, tag AS utm_source_normalise FROM visits WHERE seen_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seen_at, page NULLS FIRST, tag NULLS FIRST) = 1
)
SELECT
    session_id, min(contact_id) AS contact_id, min(seen_at) AS debut, max(seen_at) AS fin, count(*) AS nb_evenements,
    page_entree, utm_source_normalise, count(*) FILTER (type_evenement = 'form_submit') > 0 AS formulaire_envoye
FROM visits LEFT JOIN landings USING (session_id)
GROUP BY session_id, page_entree, utm_source_normalise
