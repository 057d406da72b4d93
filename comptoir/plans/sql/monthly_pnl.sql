-- uses: stage_orders, fact_ledger_entries
WITH postings AS (
    SELECT date_commande AS posted, montant_ht_eur AS income, 0 AS cost,
    NULL AS account FROM stage_orders WHERE statut <> 'ANNULEE'
    UNION ALL
    SELECT date_ecriture, 0, montant_ht_eur, compte_comptable FROM fact_ledger_entries
), months AS (
    SELECT
        strftime(posted, '%Y-%m') AS mois,
        coalesce(sum(income), 0)::DECIMAL(28, 2) AS produits,
        coalesce(sum(cost), 0)::DECIMAL(28, 2) AS charges,
        coalesce(sum(cost) FILTER (account = '401100'), 0)::DECIMAL(28, 2) AS charges_401100,
        coalesce(sum(cost) FILTER (account = '401200'), 0)::DECIMAL(28, 2) AS charges_401200,
        coalesce(sum(cost) FILTER (account = '401300'), 0)::DECIMAL(28, 2) AS charges_401300,
        (produits - charges)::DECIMAL(28, 2) AS resultat
    FROM postings WHERE posted IS NOT NULL GROUP BY 1
)
SELECT
    *, resultat / nullif(produits, 0) AS marge,
    (sum(resultat) OVER (PARTITION BY mois[1:4] ORDER BY mois))::DECIMAL(28, 2) AS resultat_ytd
FROM months
