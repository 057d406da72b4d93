-- uses: fact_orders, calendar_daily_facts, budget_variance, monthly_synthesis, quality_synthesis
WITH counts (model, column_name, nb_rows, filled, different) AS (
    SELECT 'dim_client', 'clicod', count(*), count(clicod), count(DISTINCT clicod) FROM dim_client
    UNION ALL SELECT 'fact_orders', 'cmdnum', count(*), count(cmdnum), count(DISTINCT cmdnum) FROM fact_orders
    UNION ALL
    SELECT 'campaigns', 'campagne_id', count(*), count(campagne_id),
    count(DISTINCT campagne_id) FROM marketing_campagnes
    UNION ALL SELECT 'dim_date', 'date_jour', count(*), count(date_jour),
    count(DISTINCT date_jour) FROM calendar_daily_facts
    UNION ALL SELECT 'budget_variance', 'mois', count(*), count(mois), count(DISTINCT mois) FROM budget_variance
    UNION ALL SELECT 'monthly_synthesis', 'mois', count(*), count(mois), count(DISTINCT mois) FROM monthly_synthesis
    UNION ALL SELECT 'quality_synthesis', 'flag_id', count(*), count(flag_id),
    count(DISTINCT flag_id) FROM quality_synthesis
)
SELECT model, column_name, nb_rows, nb_rows - filled AS nb_missing, filled - different AS nb_surplus,
    nb_rows = different AS passed
FROM counts
