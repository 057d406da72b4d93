SELECT
    (row_number() OVER (ORDER BY quantite_stock, artcod))::INT AS rang,
    artcod AS article_id, libelle, emplacement, quantite_stock, seuil_reappro
FROM stock_articles WHERE quantite_stock IS NOT NULL QUALIFY rang <= 10
