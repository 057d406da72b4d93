-- uses: land_campaign_stat_pages, fact_sends
WITH recount AS (
    SELECT
        campagne_id,
        count(*) AS envoyes_calcules,
        count(*) FILTER (statut IN ('OUVERT', 'CLIQUE')) AS ouverts_calcules,
        count(*) FILTER (statut = 'CLIQUE') AS clics_calcules
    FROM fact_sends GROUP BY campagne_id
)
SELECT * EXCLUDE (account, pull), envoyes = envoyes_calcules AS coherent_avec_mysql
FROM land_campaign_stat_pages LEFT JOIN recount USING (campagne_id)
