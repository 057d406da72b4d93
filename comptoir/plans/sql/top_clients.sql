-- uses: stage_orders, stage_clients
WITH named AS (
    SELECT clicod, clinom FROM stage_clients QUALIFY row_number() OVER (PARTITION BY clicod ORDER BY row_id) = 1
), revenue AS (
    SELECT clinom, sum(montant_ht_eur)::DECIMAL(28, 2) AS ca_ht,
    count(*) FILTER (statut <> 'ANNULEE') AS commandes_actives
    FROM stage_orders LEFT JOIN named USING (clicod) GROUP BY clinom
)
SELECT (row_number() OVER (ORDER BY ca_ht DESC, clinom NULLS LAST))::INT AS rang, *
FROM revenue WHERE ca_ht IS NOT NULL QUALIFY rang <= 10
