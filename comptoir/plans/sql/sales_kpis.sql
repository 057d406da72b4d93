-- uses: fact_orders
WITH labelled AS (SELECT *, coalesce(strftime(date_commande, '%Y-%m'), 'sans_date') AS mois FROM fact_orders)
SELECT
    coalesce(mois, 'total') AS periode,
    count(*) AS nb_commandes,
    count(*) FILTER (statut <> 'ANNULEE') AS commandes_actives,
    sum(montant_ht_eur)::DECIMAL(28, 2) AS ca_ht,
    sum(montant_net_eur)::DECIMAL(28, 2) AS ca_net,
    ca_net / nullif(commandes_actives, 0) AS panier_moyen,
    count(*) FILTER (statut = 'INCONNU') / nullif(nb_commandes, 0) AS part_statut_inconnu
FROM labelled GROUP BY ROLLUP (mois)
