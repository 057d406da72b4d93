WITH loads (table_name, times) AS (
    SELECT 'ventes_commandes', list(DISTINCT ingested_at) FROM ventes_commandes
    UNION ALL SELECT 'finance_ecritures', list(DISTINCT ingested_at) FROM finance_ecritures
    UNION ALL SELECT 'marketing_contacts', list(DISTINCT ingested_at) FROM marketing_contacts
    UNION ALL SELECT 'support_tickets', list(DISTINCT ingested_at) FROM support_tickets
    UNION ALL SELECT 'stock_mouvements', list(DISTINCT ingested_at) FROM stock_mouvements
), asked AS (
    SELECT *, unnest(generate_series(DATE '2026-08-30', DATE '2026-09-02', INTERVAL 1 DAY))::DATE AS run_day FROM loads
), seen AS (
    SELECT run_day, table_name,
    list_max([loaded FOR loaded IN times IF loaded <= run_day + INTERVAL 5 HOUR]) AS last_ingested_at
    FROM asked
)
SELECT *, coalesce(last_ingested_at::DATE = run_day, false) AS is_fresh,
    bool_and(is_fresh) OVER (PARTITION BY run_day) AS gate_open
FROM seen
