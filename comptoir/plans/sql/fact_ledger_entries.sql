-- uses: typed_ledger_entries, dim_supplier
SELECT
    ecriture_id,
    fournisseur_id,
    EXISTS (SELECT 1 FROM dim_supplier s WHERE s.fournisseur_id = e.fournisseur_id) AS fournisseur_connu,
    * EXCLUDE (ecriture_id, fournisseur_id, ingested_at)
FROM typed_ledger_entries e
QUALIFY ecriture_id = min(ecriture_id)
    OVER (PARTITION BY fournisseur_id, numero_facture, montant_ttc_eur, date_ecriture)
