-- uses: mart_sizes, snapshot_clients, snapshot_suppliers, snapshot_contacts, all_domains_fresh_gate
WITH published AS (
    SELECT table_name, row_count FROM mart_sizes
    UNION ALL SELECT 'snapshot_clients', count(*) FROM snapshot_clients
    UNION ALL SELECT 'snapshot_suppliers', count(*) FROM snapshot_suppliers
    UNION ALL SELECT 'snapshot_contacts', count(*) FROM snapshot_contacts
)
SELECT * FROM published WHERE (SELECT bool_and(gate_open) FROM all_domains_fresh_gate WHERE run_day = '2026-09-01')
