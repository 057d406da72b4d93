-- uses: fact_tickets
WITH created AS (
    SELECT date_creation::DATE AS date_jour, count(*) AS tickets FROM fact_tickets GROUP BY 1
), resolved AS (
    SELECT date_derniere_maj::DATE AS date_jour, count(*) AS tickets FROM fact_tickets GROUP BY 1
)
SELECT
    date_jour, coalesce(created.tickets, 0) AS nb_crees, coalesce(resolved.tickets, 0) AS nb_resolus,
    (sum(nb_crees - nb_resolus) OVER (ORDER BY date_jour))::BIGINT AS backlog
FROM created FULL JOIN resolved USING (date_jour) WHERE date_jour IS NOT NULL
