-- uses: fact_orders, fact_ledger_entries, fact_web_events
-- uses: fact_orders_incremental, fact_ledger_incremental, fact_web_events_incremental
WITH stored (table_name, day, content) AS (
    SELECT 'fact_orders', date_commande, to_json(t)::VARCHAR FROM fact_orders_incremental t
    UNION ALL SELECT 'fact_ledger_entries', date_ecriture, to_json(t)::VARCHAR FROM fact_ledger_incremental t
    UNION ALL SELECT 'fact_web_events', horodatage::DATE, to_json(t)::VARCHAR FROM fact_web_events_incremental t
), rebuilt (table_name, day, content) AS (
    SELECT 'fact_orders', date_commande, to_json(t)::VARCHAR FROM fact_orders t
    UNION ALL SELECT 'fact_ledger_entries', date_ecriture, to_json(t)::VARCHAR FROM fact_ledger_entries t
    UNION ALL SELECT 'fact_web_events', horodatage::DATE, to_json(t)::VARCHAR FROM fact_web_events t
), listed AS (
    SELECT 'before' AS kind, * FROM stored
    UNION ALL SELECT 'added', * FROM (FROM rebuilt EXCEPT ALL FROM stored)
    UNION ALL SELECT 'removed', * FROM (FROM stored EXCEPT ALL FROM rebuilt)
    UNION ALL SELECT 'after', * FROM rebuilt
)
SELECT
    table_name,
    strftime(day, '%Y-%m') AS mois,
    count(*) FILTER (kind = 'before') AS rows_before,
    count(*) FILTER (kind = 'added') AS rows_added,
    count(*) FILTER (kind = 'removed') AS rows_removed,
    count(*) FILTER (kind = 'after') AS rows_after
FROM listed GROUP BY ALL
