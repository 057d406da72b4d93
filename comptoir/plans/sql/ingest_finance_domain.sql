-- uses: apply_supplier_changes, land_bank_statements, watch_incoming_invoices
WITH sizes AS (
    SELECT 'finance_fournisseurs' AS raw_table, count(*) AS rows_stored FROM apply_supplier_changes
    UNION ALL SELECT 'finance_ecritures', count(*) FROM finance_ecritures
    UNION ALL SELECT 'finance_releve_bancaire', count(*) FROM land_bank_statements
    UNION ALL SELECT 'finance_factures_recues', count(*) FROM watch_incoming_invoices
)
SELECT 1 AS run_no, raw_table, rows_stored AS rows_loaded, rows_stored FROM sizes
UNION ALL
SELECT 2, raw_table, if(raw_table = 'finance_ecritures', rows_stored, 0), rows_stored FROM sizes
