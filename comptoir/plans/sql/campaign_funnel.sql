-- uses: land_campaign_stat_pages
WITH steps AS (
    SELECT
        campagne_id, unnest([1, 2, 3]) AS etape_no, unnest(['envoyes', 'ouverts', 'clics']) AS etape,
        unnest([sum(envoyes), sum(ouverts), sum(clics)])::BIGINT AS nombre
    FROM land_campaign_stat_pages WHERE campagne_id IS NOT NULL GROUP BY campagne_id
)
SELECT
    *,
    nombre / nullif(lag(nombre) OVER funnel, 0) AS taux_etape,
    nombre / nullif(first_value(nombre) OVER funnel, 0) AS taux_global
FROM steps WINDOW funnel AS (PARTITION BY campagne_id ORDER BY etape_no)
