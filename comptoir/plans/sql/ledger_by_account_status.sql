-- uses: fact_ledger_entries
SELECT
    compte_comptable, statut_paiement, count(*) AS nb_ecritures,
    sum(montant_ht_eur)::DECIMAL(28, 2) AS montant_ht_eur, sum(montant_ttc_eur)::DECIMAL(28, 2) AS montant_ttc_eur
FROM fact_ledger_entries GROUP BY compte_comptable, statut_paiement
