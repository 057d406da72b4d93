SELECT
    artcod AS article_id, libelle, emplacement, seuil_reappro, quantite_stock,
    quantite_stock < 0 AS stock_negatif, quantite_stock < seuil_reappro AS sous_seuil_reappro
FROM stock_articles
