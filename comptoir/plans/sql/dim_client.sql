-- uses: stage_clients, discount_similarities
WITH best AS (
    SELECT * FROM discount_similarities
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, client_nom_saisi) = 1
)
SELECT
    row_id, c.clicod, clinom, clivil, clicp, est_doublon_probable,
    CASE WHEN score >= 0.5 THEN remise_pct END AS remise_pct,
    CASE WHEN score >= 0.5 THEN client_nom_saisi END AS remise_source_nom,
    score AS remise_score_confiance
FROM stage_clients c LEFT JOIN best USING (row_id)
