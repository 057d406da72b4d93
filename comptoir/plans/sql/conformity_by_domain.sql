-- uses: quality_synthesis
SELECT
    coalesce(q.domaine, 'Total') AS domaine,
    sum(q.lignes_totales)::BIGINT AS lignes_totales,
    sum(q.lignes_flaguees)::BIGINT AS lignes_flaguees,
    1 - sum(q.lignes_flaguees) / nullif(sum(q.lignes_totales), 0) AS part_conforme
FROM quality_synthesis q GROUP BY ROLLUP (q.domaine)
