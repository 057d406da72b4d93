WITH observed AS (
    SELECT * FROM ventes_clients WHERE clicod IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clicod, ingested_at ORDER BY row_id) = 1
), changed AS (
    SELECT * FROM observed
    QUALIFY lag([clinom, clivil, clicp]) OVER (PARTITION BY clicod ORDER BY ingested_at)
        IS DISTINCT FROM [clinom, clivil, clicp]
)
SELECT
    clicod, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY clicod ORDER BY ingested_at) AS valid_to,
    clinom, clivil, clicp, md5(clicod || '|' || ingested_at) AS scd_id
FROM changed
