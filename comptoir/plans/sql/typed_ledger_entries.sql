-- The ledger with its amounts read, double entries still in.
WITH plain AS (
    SELECT *, translate(montant_ht, ', ', '.') AS ht, translate(taux_tva, ', ', '.') AS tva,
    translate(montant_ttc, ', ', '.') AS ttc
    FROM finance_ecritures
)
SELECT
    ecriture_id, fournisseur_id, trim(numero_facture, ' ') AS numero_facture, date_ecriture,
    CASE WHEN regexp_full_match(ht, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN ht::DECIMAL(18, 2) END AS montant_ht_eur,
    CASE WHEN regexp_full_match(tva, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN tva::DECIMAL(18, 2) END AS taux_tva,
    CASE WHEN regexp_full_match(ttc, '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN ttc::DECIMAL(18, 2) END AS montant_ttc_eur,
    trim(compte_comptable, ' ') AS compte_comptable, trim(statut_paiement, ' ') AS statut_paiement, ingested_at
FROM plain
