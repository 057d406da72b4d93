-- uses: reconcile_invoices
SELECT
    canal,
    count(*) AS nb_factures,
    count(*) FILTER (rapprochee) AS nb_rapprochees,
    nb_rapprochees / nb_factures AS taux_rapprochement,
    coalesce(sum(montant_ttc_eur) FILTER (NOT rapprochee), 0)::DECIMAL(28, 2) AS montant_non_rapproche_eur,
    avg(coalesce(ecart_jours, 0)) FILTER (rapprochee) AS ecart_jours_moyen
FROM reconcile_invoices GROUP BY canal
