-- uses: dim_contact
-- The cleaned web events with their load time.
SELECT
    session_id, contact_id, type_evenement,
    CASE WHEN regexp_full_match(horodatage, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
        THEN try_strptime(horodatage, '%Y-%m-%dT%H:%M:%S') END AS horodatage,
    regexp_replace(lower(trim(contexte_utm_source, ' ')), '^emial$', 'email') AS utm_source_normalise,
    lower(trim(contexte_utm_medium, ' ')) AS utm_medium_normalise,
    contexte_utm_campaign AS utm_campaign,
    contexte_page AS page,
    contact_id IS NULL OR contact_id IN (SELECT contact_id FROM dim_contact) AS contact_connu,
    ingested_at
FROM marketing_evenements_web
