-- uses: fact_stock_movements
SELECT
    article_id,
    strftime(date_mouvement, '%Y-%m') AS mois,
    count(*) AS nb_mouvements,
    (sum(quantite) FILTER (type_mouvement = 'ENTREE'))::BIGINT AS qte_entrees,
    (sum(quantite) FILTER (type_mouvement = 'SORTIE'))::BIGINT AS qte_sorties,
    (sum(quantite) FILTER (type_mouvement = 'INVENTAIRE'))::BIGINT AS qte_inventaire
FROM fact_stock_movements GROUP BY 1, 2
