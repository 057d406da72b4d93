SELECT DISTINCT ON (artcod, type_mvt, quantite, date_mvt, source_mvt)
    mvtid AS mouvement_id, artcod AS article_id, type_mvt AS type_mouvement, quantite,
    date_mvt AS date_mouvement, source_mvt AS source_mouvement
FROM stock_mouvements ORDER BY mvtid
