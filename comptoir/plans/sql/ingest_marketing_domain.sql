-- uses: dim_contact, land_campaign_stat_pages, land_web_event_files
WITH sizes AS (
    SELECT 'marketing_contacts' AS raw_table, count(*) AS loaded, 0 AS before FROM dim_contact
    UNION ALL SELECT 'marketing_campagnes', count(*), 0 FROM marketing_campagnes
    UNION ALL SELECT 'marketing_envois', count(*), 0 FROM marketing_envois
    UNION ALL SELECT 'marketing_stats_saas', count(*), 0 FROM land_campaign_stat_pages
    UNION ALL
    SELECT 'marketing_evenements_web', count(*),
    (SELECT count(*) FROM marketing_evenements_web) FROM land_web_event_files
)
SELECT 1 AS run_no, raw_table, loaded AS rows_loaded, before + loaded AS rows_stored FROM sizes
UNION ALL
SELECT 2, raw_table, if(raw_table = 'marketing_evenements_web', 0, loaded), before + loaded FROM sizes
