-- uses: fact_orders, reconcile_invoices, campaign_performance
WITH figures (domaine, indicateur, montant_eur, nb_total, nb_ok) AS (
    SELECT 'Ventes', 'ca_net', (sum(montant_net_eur) FILTER (statut = 'VALIDEE'))::DECIMAL(28, 2), NULL,
    NULL FROM fact_orders
    UNION ALL
    SELECT 'Finance', canal, NULL, count(*), count(ecriture_rapprochee_id) FROM reconcile_invoices GROUP BY canal
    UNION ALL
    SELECT 'Marketing', 'campagnes_coherentes', NULL, count(*),
    count(*) FILTER (coherent_avec_mysql) FROM campaign_performance
)
SELECT *, if(nb_total = 0, 0, 100 * nb_ok / nb_total) AS pct FROM figures
