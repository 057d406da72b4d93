-- uses: stock_variations
WITH balances AS (
    SELECT *, (sum(variation) OVER (PARTITION BY article_id ORDER BY date_mouvement, mouvement_id))::BIGINT AS solde
    FROM stock_variations WHERE date_mouvement IS NOT NULL
)
SELECT
    *, solde < 0 AND lag(solde, 1, 0) OVER (PARTITION BY article_id ORDER BY date_mouvement, mouvement_id) >= 0
        AS passe_en_negatif
FROM balances
