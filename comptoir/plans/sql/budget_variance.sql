-- uses: stage_orders
WITH budget (mois, budget_qte) AS (
    VALUES ('2026-01', 3500), ('2026-02', 3780), ('2026-03', 4082), ('2026-04', 4409),
        ('2026-05', 4762), ('2026-06', 5143), ('2026-07', 5554), ('2026-08', 5999)
), actual AS (
    SELECT strftime(date_commande, '%Y-%m') AS mois, sum(qte_commandee)::BIGINT AS quantity,
    sum(montant_ht_eur) AS revenue
    FROM stage_orders WHERE statut <> 'ANNULEE' GROUP BY 1
)
SELECT
    mois,
    quantity AS qte_reelle,
    budget_qte::BIGINT AS budget_qte,
    (round((revenue * 100)::HUGEINT / nullif(quantity, 0))::BIGINT * 0.01)::DECIMAL(18, 2) AS prix_reel_moyen,
    255::DECIMAL(18, 2) AS budget_prix_moyen,
    revenue::DECIMAL(28, 2) AS ca_reel,
    (budget_qte * 255)::DECIMAL(28, 2) AS ca_budget,
    ((quantity - budget_qte) * 255)::DECIMAL(28, 2) AS ecart_volume,
    (revenue - 255 * nullif(quantity, 0))::DECIMAL(28, 2) AS ecart_prix,
    (ecart_volume + ecart_prix)::DECIMAL(28, 2) AS ecart_total
FROM actual JOIN budget USING (mois)
