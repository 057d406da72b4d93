-- uses: stock_variations
SELECT
    article_id, count(*) AS nb_mouvements, sum(variation)::BIGINT AS solde, solde < 0 AS solde_negatif,
    max(date_mouvement) AS dernier_mouvement
FROM stock_variations GROUP BY article_id
