-- uses: stage_orders, fact_ledger_entries, fact_sends
WITH days AS (
    SELECT unnest(generate_series(DATE '2025-12-01', DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS date_jour
), sales AS (
    SELECT * FROM stage_orders WHERE statut <> 'ANNULEE'
)
SELECT
    date_jour, year(date_jour)::INT AS annee, month(date_jour)::INT AS mois,
    rpad(monthname(date_jour), 9, ' ') AS nom_mois,
    quarter(date_jour)::INT AS trimestre, isodow(date_jour)::INT AS jour_semaine, isodow(date_jour) > 5 AS est_weekend,
    (SELECT count(*) FROM sales WHERE date_commande = date_jour) AS nb_commandes,
    (SELECT coalesce(sum(montant_ht_eur), 0) FROM sales WHERE date_commande = date_jour)::DECIMAL(28, 2) AS ca_ht,
    (SELECT count(*) FROM fact_ledger_entries WHERE date_ecriture = date_jour) AS nb_ecritures,
    (SELECT coalesce(sum(montant_ht_eur), 0) FROM fact_ledger_entries WHERE date_ecriture = date_jour)::DECIMAL(28, 2)
        AS depenses_ht,
    (SELECT count(*) FROM fact_sends WHERE date_envoi = date_jour) AS nb_envois,
    (SELECT count(*) FROM fact_sends WHERE date_envoi = date_jour AND statut = 'CLIQUE') AS nb_clics
FROM days
