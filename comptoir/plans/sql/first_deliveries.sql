-- Each file name's earliest delivery.
SELECT source_file, ingested_at, contenu
FROM fichiers_recus
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY ingested_at) = 1
