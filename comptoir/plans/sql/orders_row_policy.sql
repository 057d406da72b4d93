-- uses: stage_orders
WITH served AS (SELECT unnest(['finance', 'direction', 'agent_ia', 'commercial']) AS role_name, * FROM stage_orders)
SELECT
    role_name, strftime(date_commande, '%Y-%m') AS mois, statut,
    count(*) AS nb_commandes, sum(montant_ht_eur)::DECIMAL(28, 2) AS ca_ht
FROM served WHERE NOT (role_name = 'commercial' AND statut = 'ANNULEE') GROUP BY ALL
