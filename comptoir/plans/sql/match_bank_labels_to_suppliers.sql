-- uses: stage_bank_lines, dim_supplier
WITH payees AS (
    SELECT
        libelle_normalise, count(*) AS nb_lignes, sum(montant_eur)::DECIMAL(28, 2) AS montant_eur,
        list_distinct([substr('  ' || libelle_normalise || ' ', i, 3) FOR i IN range(1, length(libelle_normalise) + 2)])
            AS grams
    FROM stage_bank_lines WHERE libelle_normalise <> '' GROUP BY libelle_normalise
), suppliers AS (
    SELECT
        fournisseur_id, upper(regexp_replace(raison_sociale, '[^A-Za-z0-9]', '', 'g')) AS name_key,
        list_distinct([substr('  ' || name_key || ' ', i, 3) FOR i IN range(1, length(name_key) + 2)]) AS grams
    FROM dim_supplier WHERE name_key <> ''
), scores AS (
    SELECT
        libelle_normalise, fournisseur_id, len(list_intersect(p.grams, s.grams)) AS shared,
        shared / (len(p.grams) + len(s.grams) - shared) AS score
    FROM payees p, suppliers s
), best AS (
    SELECT * FROM scores WHERE score >= 0.5
    QUALIFY row_number() OVER (PARTITION BY libelle_normalise ORDER BY score DESC, fournisseur_id) = 1
)
SELECT libelle_normalise, nb_lignes, montant_eur, fournisseur_id,
    score FROM payees LEFT JOIN best USING (libelle_normalise)
