-- uses: land_campaign_stat_pages
SELECT * FROM land_campaign_stat_pages
