-- uses: stage_clients, dim_supplier, fact_ledger_entries, dim_contact
WITH flags (domaine, flag, description, severite) AS (
    VALUES
        ('Ventes', 'est_doublon_probable', 'Another client has the same name and town.', 'informatif'),
        ('Finance', 'siren_valide', 'The supplier''s company number is absent or is not nine digits.', 'structurel'),
        ('Finance', 'fournisseur_connu', 'The ledger entry names no current supplier.', 'structurel'),
        ('Marketing', 'contact_doublon_probable', 'Another contact has the same email address.', 'informatif')
), verdicts (flag, at_fault) AS (
    SELECT 'est_doublon_probable', est_doublon_probable FROM stage_clients
    UNION ALL SELECT 'siren_valide', NOT coalesce(siren_valide, false) FROM dim_supplier
    UNION ALL SELECT 'fournisseur_connu', NOT fournisseur_connu FROM fact_ledger_entries
    UNION ALL SELECT 'contact_doublon_probable', contact_doublon_probable FROM dim_contact
)
SELECT
    concat_ws('.', domaine, flag) AS flag_id, domaine, flag, description, severite,
    count(at_fault) AS lignes_totales,
    count(*) FILTER (at_fault) AS lignes_flaguees,
    ((20000 * lignes_flaguees + lignes_totales) // nullif(2 * lignes_totales, 0) * 0.01)::DECIMAL(5, 2) AS pct_flague
FROM flags LEFT JOIN verdicts USING (flag) GROUP BY domaine, flag, description, severite
