-- uses: monthly_synthesis, monthly_pnl
WITH points AS (
    SELECT
        mois, unnest(['ca_ht', 'depenses_ht', 'clics']) AS serie,
        unnest([coalesce(produits, 0), coalesce(charges, 0), coalesce(clics, 0)])::DECIMAL(28, 2) AS valeur
    FROM monthly_synthesis LEFT JOIN monthly_pnl USING (mois) WHERE mois IS NOT NULL
), base AS (
    SELECT serie, valeur AS base_value FROM points
    WHERE mois = (SELECT mois FROM points GROUP BY mois HAVING bool_and(valeur <> 0) ORDER BY mois LIMIT 1)
)
SELECT mois, serie, valeur, 100 * valeur / base_value AS indice, mois = max(mois) OVER () AS dernier_mois
FROM points LEFT JOIN base USING (serie)
