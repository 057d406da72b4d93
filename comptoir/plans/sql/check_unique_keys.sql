-- uses: stage_orders, stage_discounts, fact_ledger_entries, campaign_performance, fact_tickets
-- uses: dim_stock_articles, fact_stock_movements
WITH occurrences (model, column_name, sizes) AS (
    SELECT 'stage_clients', 'clicod', map_values(histogram(clicod)) FROM stage_clients
    UNION ALL SELECT 'stage_orders', 'cmdnum', map_values(histogram(cmdnum)) FROM stage_orders
    UNION ALL SELECT 'stage_discounts', 'client_nom_saisi', map_values(histogram(client_nom_saisi)) FROM stage_discounts
    UNION ALL SELECT 'dim_supplier', 'fournisseur_id', map_values(histogram(fournisseur_id)) FROM dim_supplier
    UNION ALL SELECT 'fact_ledger_entries', 'ecriture_id', map_values(histogram(ecriture_id)) FROM fact_ledger_entries
    UNION ALL SELECT 'dim_contact', 'contact_id', map_values(histogram(contact_id)) FROM dim_contact
    UNION ALL SELECT 'fact_sends', 'envoi_id', map_values(histogram(envoi_id)) FROM fact_sends
    UNION ALL SELECT 'campaign_performance', 'campagne_id', map_values(histogram(campagne_id)) FROM campaign_performance
    UNION ALL SELECT 'fact_tickets', 'ticket_id', map_values(histogram(ticket_id)) FROM fact_tickets
    UNION ALL SELECT 'dim_stock_articles', 'article_id', map_values(histogram(article_id)) FROM dim_stock_articles
    UNION ALL SELECT 'fact_stock_movements', 'mouvement_id',
    map_values(histogram(mouvement_id)) FROM fact_stock_movements
), repeats AS (
    SELECT model, column_name, [size FOR size IN coalesce(sizes, []) IF size > 1] AS sizes FROM occurrences
)
SELECT
    model, column_name, len(sizes) AS nb_repeated_values, coalesce(list_sum(sizes), 0)::BIGINT AS nb_rows_involved,
    len(sizes) = 0 AS passed
FROM repeats
