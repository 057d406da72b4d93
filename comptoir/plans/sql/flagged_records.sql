-- uses: stage_clients, dim_supplier, fact_ledger_entries, dim_contact
SELECT 'Ventes.est_doublon_probable' AS flag_id, 'informatif' AS severite, row_id AS record_id, clinom AS valeur
FROM stage_clients WHERE est_doublon_probable
UNION ALL
SELECT 'Finance.siren_valide', 'structurel', fournisseur_id, siren_normalise
FROM dim_supplier WHERE siren_valide IS NULL OR NOT siren_valide
UNION ALL
SELECT 'Finance.fournisseur_connu', 'structurel', ecriture_id, fournisseur_id::VARCHAR
FROM fact_ledger_entries WHERE NOT fournisseur_connu
UNION ALL
SELECT 'Marketing.contact_doublon_probable', 'informatif', contact_id, email_normalise
FROM dim_contact WHERE contact_doublon_probable
