-- uses: first_deliveries
WITH RECURSIVE answers AS MATERIALIZED (
    SELECT
        split_part(source_file, '_', 2) AS account,
        split_part(source_file, '_', 3) AS pull,
        regexp_extract(source_file, '([0-9]+)\.json$', 1)::BIGINT AS page,
        TRY_CAST(decode(contenu) AS JSON) AS body,
        (body -> 'a_page_suivante')::VARCHAR IS NOT DISTINCT FROM 'true' AS has_next
    FROM first_deliveries WHERE source_file GLOB 'stats_*_*_*.json'
), walked AS (
    SELECT * FROM answers WHERE page = 1 AND body IS NOT NULL
    UNION ALL
    SELECT answers.* FROM walked JOIN answers USING (account, pull)
    WHERE walked.has_next AND answers.page = walked.page + 1 AND answers.body IS NOT NULL
), results AS (
    SELECT account, pull, unnest(json_extract(body, '$.resultats[*]')) AS item
    FROM walked SEMI JOIN (SELECT * FROM walked WHERE NOT has_next) ended USING (account, pull)
)
SELECT
    account, pull, (item ->> 'campagne_id')::BIGINT AS campagne_id, item ->> 'nom' AS nom,
    (item ->> 'envoyes')::BIGINT AS envoyes, (item ->> 'ouverts')::BIGINT AS ouverts,
    (item ->> 'clics')::BIGINT AS clics,
    (item ->> 'desabonnements')::BIGINT AS desabonnements,
    (item ->> 'taux_ouverture')::DECIMAL(9, 4) AS taux_ouverture, (item ->> 'taux_clic')::DECIMAL(9, 4) AS taux_clic
FROM results
QUALIFY pull = max(pull) OVER (PARTITION BY account)
