-- uses: fact_stock_movements
-- What each movement of a named article adds to its stock.
SELECT
    mouvement_id, article_id, date_mouvement,
    coalesce(quantite::BIGINT * CASE type_mouvement WHEN 'ENTREE' THEN 1 WHEN 'INVENTAIRE' THEN 1 WHEN 'SORTIE'
        THEN -1 END, 0)
        AS variation
FROM fact_stock_movements WHERE article_id IS NOT NULL
