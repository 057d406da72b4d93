SELECT DISTINCT
    cdc_lsn, cdc_seq,
    CASE changes.cdc_operation WHEN 1 THEN 'delete' WHEN 2 THEN 'insert' ELSE 'update_after' END AS cdc_operation,
    fournisseur_id, raison_sociale, siren, iban, max(cdc_lsn) OVER () AS next_lsn
FROM finance_fournisseurs_cdc changes
WHERE changes.cdc_operation IN (1, 2, 4)
    AND coalesce(cdc_lsn > (SELECT max(cdc_lsn) FROM finance_fournisseurs_cdc WHERE ingested_at < '2026-05-01'), true)
