-- uses: fact_orders, reconcile_invoices, fact_web_events, campaign_performance, fact_tickets, dim_stock_articles
-- uses: fact_stock_movements, budget_variance, monthly_synthesis, quality_synthesis
-- Each mart with its number of rows and the roles that may read it.
SELECT 'dim_date' AS table_name, 304::BIGINT AS row_count, 'rh finance direction commercial marketing' AS readers
UNION ALL SELECT 'dim_client', count(*), 'rh finance direction commercial' FROM dim_client
UNION ALL SELECT 'fact_orders', count(*), 'rh finance direction commercial' FROM fact_orders
UNION ALL SELECT 'dim_supplier', count(*), 'rh finance direction' FROM dim_supplier
UNION ALL SELECT 'fact_ledger_entries', count(*), 'rh finance direction' FROM fact_ledger_entries
UNION ALL SELECT 'reconcile_invoices', count(*), 'rh finance direction' FROM reconcile_invoices
UNION ALL SELECT 'dim_contact', count(*), 'rh marketing' FROM dim_contact
UNION ALL SELECT 'fact_sends', count(*), 'rh marketing' FROM fact_sends
UNION ALL SELECT 'fact_web_events', count(*), 'rh marketing' FROM fact_web_events
UNION ALL SELECT 'campaign_performance', count(*), 'rh marketing direction' FROM campaign_performance
UNION ALL SELECT 'fact_tickets', count(*), 'support direction' FROM fact_tickets
UNION ALL SELECT 'dim_stock_articles', count(*), 'stock direction' FROM dim_stock_articles
UNION ALL SELECT 'fact_stock_movements', count(*), 'stock direction' FROM fact_stock_movements
UNION ALL SELECT 'budget_variance', count(*), 'finance direction commercial' FROM budget_variance
UNION ALL SELECT 'monthly_synthesis', count(*), 'finance direction commercial marketing' FROM monthly_synthesis
UNION ALL SELECT 'quality_synthesis', count(*), 'finance direction commercial marketing' FROM quality_synthesis
