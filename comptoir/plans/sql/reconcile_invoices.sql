-- uses: stage_received_invoices, dim_supplier, fact_ledger_entries
WITH invoices AS MATERIALIZED (
    SELECT row_number() OVER () AS invoice_no, i.*, s.fournisseur_id
    FROM stage_received_invoices i
    LEFT JOIN dim_supplier s ON s.siren_valide AND s.siren_normalise = i.siren_normalise
)
SELECT
    i.numero_facture, fournisseur_nom, i.fournisseur_id, date_facture, i.montant_ttc_eur, canal,
    ecriture_id AS ecriture_rapprochee_id, date_ecriture, abs(date_ecriture - date_facture)::INT AS ecart_jours,
    ecriture_id IS NOT NULL AS rapprochee
FROM invoices i
LEFT JOIN fact_ledger_entries e
    ON e.fournisseur_id = i.fournisseur_id AND abs(e.montant_ttc_eur - i.montant_ttc_eur) < 0.01
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY ecart_jours NULLS LAST, ecriture_id) = 1
