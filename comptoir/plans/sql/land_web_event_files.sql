-- uses: first_deliveries
WITH files AS (
    SELECT source_file, ingested_at, TRY_CAST(decode(contenu) AS JSON) AS body
    FROM first_deliveries
    WHERE source_file GLOB 'evenements_web_*.json' AND source_file NOT IN (SELECT source_file
        FROM marketing_evenements_web)
), items AS (
    SELECT source_file, ingested_at, unnest(json_extract(body, '$[*]')) AS item FROM files
)
SELECT
    (item ->> 'session_id')::BIGINT AS session_id,
    (item ->> 'contact_id')::BIGINT AS contact_id,
    item ->> 'type' AS type_evenement,
    item ->> 'horodatage' AS horodatage,
    item ->> '$.contexte.utm_source' AS contexte_utm_source,
    item ->> '$.contexte.utm_medium' AS contexte_utm_medium,
    item ->> '$.contexte.utm_campaign' AS contexte_utm_campaign,
    item ->> '$.contexte.page' AS contexte_page,
    source_file, ingested_at
FROM items
