-- uses: fact_stock_movements
SELECT mouvement_id, article_id, date_mouvement
FROM fact_stock_movements
WHERE article_id IS NOT NULL AND article_id NOT IN (SELECT artcod FROM stock_articles)
