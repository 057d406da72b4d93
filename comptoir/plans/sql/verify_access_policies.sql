-- uses: mart_sizes
WITH asked AS (
    SELECT *, unnest(['rh', 'finance', 'direction', 'commercial', 'marketing', 'support', 'stock', 'agent_ia'])
        AS role_name
    FROM mart_sizes
)
SELECT
    role_name,
    table_name,
    list_contains(string_split(readers, ' '), replace(role_name, 'agent_ia', 'direction')) AS granted,
    CASE
        WHEN NOT granted THEN NULL
        WHEN role_name = 'rh' AND table_name <> 'dim_date' THEN 0
        WHEN role_name = 'commercial' AND table_name = 'fact_orders'
            THEN (SELECT count(*) FROM fact_orders WHERE statut <> 'ANNULEE')
        ELSE row_count
    END AS visible_rows
FROM asked
