-- uses: budget_variance
SELECT
    mois,
    unnest([1, 2, 3, 4]) AS etape_no,
    unnest(['budget', 'volume', 'prix', 'reel']) AS etape,
    unnest([ca_budget, ecart_volume, ecart_prix, ca_reel]) AS montant_eur,
    unnest([ca_budget, ca_budget + ecart_volume, ca_budget + ecart_total, ca_reel])::DECIMAL(28, 2) AS niveau_eur
FROM budget_variance
