-- uses: stage_orders, dim_client
WITH rates AS (
    SELECT clicod, remise_pct FROM dim_client QUALIFY row_number() OVER (PARTITION BY clicod ORDER BY row_id) = 1
)
SELECT
    o.row_id, o.cmdnum, o.clicod, date_commande, o.artcod, qte_commandee, prix_unitaire_eur, montant_ht_eur, remise_pct,
    round(montant_ht_eur::DECIMAL(28, 2) * (1 - coalesce(remise_pct, 0) * 0.01), 2)::DECIMAL(18, 2) AS montant_net_eur,
    statut, client_connu, source_file, ingested_at
FROM stage_orders o
JOIN ventes_commandes landed ON landed.row_id = o.row_id
LEFT JOIN rates ON rates.clicod = o.clicod
