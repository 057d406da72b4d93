-- uses: dim_supplier, fact_ledger_entries
WITH suppliers AS (
    SELECT
        count(*) AS nb_fournisseurs,
        count(*) FILTER (NOT siren_valide) AS nb_siren_invalides,
        count(*) FILTER (siren_valide IS NULL) AS nb_siren_absents,
        nb_siren_invalides / nullif(nb_fournisseurs, 0) AS part_siren_invalides
    FROM dim_supplier
), entries AS (
    SELECT
        count(*) AS nb_ecritures,
        count(*) FILTER (NOT siren_valide) AS nb_ecritures_siren_invalide,
        count(*) FILTER (NOT fournisseur_connu) AS nb_ecritures_inconnues,
        nb_ecritures_inconnues / nullif(nb_ecritures, 0) AS part_ecritures_inconnues
    FROM fact_ledger_entries LEFT JOIN dim_supplier USING (fournisseur_id)
)
SELECT * FROM suppliers POSITIONAL JOIN entries
