SELECT * EXCLUDE (source_file, ingested_at), min(ingested_at) AS first_ingested_at
FROM marketing_evenements_web GROUP BY ALL
