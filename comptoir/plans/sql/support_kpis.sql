-- uses: fact_tickets
SELECT
    CASE WHEN grouping(categorie) = 0 THEN 'categorie' WHEN grouping(statut) = 0
        THEN 'statut_priorite' ELSE 'total' END AS niveau,
    categorie, statut, priorite,
    count(*) AS nb_tickets,
    count(*) FILTER (statut IN ('ouvert', 'en_cours')) AS nb_ouverts,
    avg(delai_resolution_jours) AS delai_moyen_jours,
    avg(satisfaction) AS satisfaction_moyenne,
    avg(schema_ancien::INT) AS part_schema_ancien
FROM fact_tickets GROUP BY GROUPING SETS ((), (categorie), (statut, priorite))
