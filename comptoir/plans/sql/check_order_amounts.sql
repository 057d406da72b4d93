-- uses: stage_orders
SELECT
    row_id, cmdnum, qte_commandee, prix_unitaire_eur, montant_ht_eur,
    (montant_ht_eur - qte_commandee * prix_unitaire_eur::DECIMAL(28, 2))::DECIMAL(28, 2) AS ecart_eur
FROM stage_orders WHERE ecart_eur NOT BETWEEN -0.01 AND 0.01
