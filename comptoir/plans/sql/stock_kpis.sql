-- uses: fact_stock_movements
SELECT
    count(*) AS nb_articles,
    count(*) FILTER (quantite_stock < 0) AS nb_ruptures,
    count(*) FILTER (quantite_stock < seuil_reappro) AS nb_sous_seuil,
    nb_ruptures / nullif(nb_articles, 0) AS part_ruptures,
    (SELECT sum(quantite)::BIGINT FROM fact_stock_movements WHERE type_mouvement = 'ENTREE') AS qte_entrees,
    (SELECT sum(quantite)::BIGINT FROM fact_stock_movements WHERE type_mouvement = 'SORTIE') AS qte_sorties,
    (SELECT sum(quantite)::BIGINT FROM fact_stock_movements WHERE type_mouvement = 'INVENTAIRE') AS qte_inventaire
FROM stock_articles
