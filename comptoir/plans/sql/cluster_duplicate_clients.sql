-- uses: stage_clients
WITH RECURSIVE named AS (
    SELECT row_id, clivil, list_distinct(
        [substr('  ' || clinom_normalise || ' ', i, 3) FOR i IN range(1, length(clinom_normalise) + 2)]) AS grams
    FROM stage_clients WHERE clinom_normalise <> ''
), links AS MATERIALIZED (
    SELECT a.row_id AS near, b.row_id AS far
    FROM named a JOIN named b ON a.clivil IS NOT DISTINCT FROM b.clivil
    WHERE 2 * len(list_intersect(a.grams, b.grams)) >= len(list_distinct(a.grams || b.grams))
), reached AS (
    SELECT row_id, clicod, row_id AS member FROM stage_clients
    UNION
    SELECT row_id, clicod, far FROM reached JOIN links ON near = member
)
SELECT row_id, clicod, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY row_id, clicod
