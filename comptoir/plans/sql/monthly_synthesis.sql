-- uses: stage_orders, fact_ledger_entries, fact_sends
WITH sent AS (
    SELECT strftime(date_envoi, '%Y-%m') AS mois, count(*) FILTER (statut = 'CLIQUE') AS clics, count(*) AS envois
    FROM fact_sends GROUP BY 1
), sold AS (
    SELECT strftime(date_commande, '%Y-%m') AS mois, sum(montant_ht_eur)::DECIMAL(28, 2) AS ca_ht,
    count(*) AS nb_commandes
    FROM stage_orders WHERE statut <> 'ANNULEE' GROUP BY 1
), spent AS (
    SELECT strftime(date_ecriture, '%Y-%m') AS mois, sum(montant_ttc_eur)::DECIMAL(28, 2) AS depenses_ttc
    FROM fact_ledger_entries GROUP BY 1
)
SELECT *, (ca_ht - depenses_ttc)::DECIMAL(28, 2) AS marge_brute_approx
FROM sent FULL JOIN sold USING (mois) FULL JOIN spent USING (mois)
