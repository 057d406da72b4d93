-- uses: monthly_synthesis
WITH months AS (SELECT * FROM monthly_synthesis WHERE mois IS NOT NULL), pairs AS (
    SELECT 'clics' AS serie_a, 'ca_ht' AS serie_b, count(clics + ca_ht) AS nb_mois,
    corr(clics, ca_ht) AS pearson FROM months
    UNION ALL SELECT 'clics', 'depenses_ttc', count(clics + depenses_ttc), corr(clics, depenses_ttc) FROM months
    UNION ALL SELECT 'ca_ht', 'depenses_ttc', count(ca_ht + depenses_ttc), corr(ca_ht, depenses_ttc) FROM months
)
SELECT serie_a, serie_b, nb_mois, CASE WHEN isfinite(pearson) THEN pearson END AS correlation FROM pairs
