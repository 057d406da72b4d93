WITH cleaned AS (
    SELECT
        row_id, upper(trim(clicod, ' ')) AS clicod, trim(clinom, ' ') AS clinom,
        upper(regexp_replace(clinom, '[^A-Za-z0-9]', '', 'g')) AS clinom_normalise,
        trim(clivil, ' ') AS clivil, trim(clicp, ' ') AS clicp
    FROM ventes_clients
    WHERE ingested_at = (SELECT max(ingested_at) FROM ventes_clients)
)
SELECT *, count(*) OVER (PARTITION BY clinom_normalise, clivil) > 1 AS est_doublon_probable FROM cleaned
