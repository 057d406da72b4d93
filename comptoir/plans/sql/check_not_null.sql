-- uses: fact_orders, stage_bank_lines, fact_web_events, campaign_performance, fact_tickets, dim_stock_articles
-- uses: fact_stock_movements, monthly_synthesis
WITH counts (model, column_name, nb_rows, filled) AS (
    SELECT 'stage_clients', 'clicod', count(*), count(clicod) FROM stage_clients
    UNION ALL SELECT 'stage_orders', 'cmdnum', count(*), count(cmdnum) FROM stage_orders
    UNION ALL SELECT 'stage_orders', 'date_commande', count(*), count(date_commande) FROM stage_orders
    UNION ALL SELECT 'stage_discounts', 'client_nom_saisi', count(*), count(client_nom_saisi) FROM stage_discounts
    UNION ALL SELECT 'fact_orders', 'montant_net_eur', count(*), count(montant_net_eur) FROM fact_orders
    UNION ALL SELECT 'dim_supplier', 'fournisseur_id', count(*), count(fournisseur_id) FROM dim_supplier
    UNION ALL SELECT 'fact_ledger_entries', 'ecriture_id', count(*), count(ecriture_id) FROM fact_ledger_entries
    UNION ALL SELECT 'fact_ledger_entries', 'montant_ttc_eur', count(*), count(montant_ttc_eur) FROM fact_ledger_entries
    UNION ALL SELECT 'stage_bank_lines', 'montant_eur', count(*), count(montant_eur) FROM stage_bank_lines
    UNION ALL SELECT 'dim_contact', 'contact_id', count(*), count(contact_id) FROM dim_contact
    UNION ALL SELECT 'fact_sends', 'envoi_id', count(*), count(envoi_id) FROM fact_sends
    UNION ALL SELECT 'fact_web_events', 'session_id', count(*), count(session_id) FROM fact_web_events
    UNION ALL SELECT 'campaign_performance', 'campagne_id', count(*), count(campagne_id) FROM campaign_performance
    UNION ALL SELECT 'fact_tickets', 'ticket_id', count(*), count(ticket_id) FROM fact_tickets
    UNION ALL SELECT 'fact_tickets', 'client_id', count(*), count(client_id) FROM fact_tickets
    UNION ALL SELECT 'dim_stock_articles', 'article_id', count(*), count(article_id) FROM dim_stock_articles
    UNION ALL SELECT 'fact_stock_movements', 'mouvement_id', count(*), count(mouvement_id) FROM fact_stock_movements
    UNION ALL SELECT 'monthly_synthesis', 'mois', count(*), count(mois) FROM monthly_synthesis
)
SELECT model, column_name, nb_rows, nb_rows - filled AS nb_failures, nb_rows = filled AS passed FROM counts
