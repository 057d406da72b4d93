-- uses: first_deliveries
WITH loads (source_name, last_ingested_at, warning_days, error_days) AS (
    SELECT 'ventes_clients', max(ingested_at), 1, 2 FROM ventes_clients
    UNION ALL SELECT 'ventes_commandes', max(ingested_at), 1, 2 FROM ventes_commandes
    UNION ALL SELECT 'finance_fournisseurs_cdc', max(ingested_at), 1, 2 FROM finance_fournisseurs_cdc
    UNION ALL SELECT 'finance_ecritures', max(ingested_at), 1, 2 FROM finance_ecritures
    UNION ALL SELECT 'marketing_contacts', max(ingested_at), 1, 2 FROM marketing_contacts
    UNION ALL SELECT 'marketing_campagnes', max(ingested_at), 1, 2 FROM marketing_campagnes
    UNION ALL SELECT 'marketing_envois', max(ingested_at), 1, 2 FROM marketing_envois
    UNION ALL SELECT 'marketing_evenements_web', max(ingested_at), 1, 2 FROM marketing_evenements_web
    UNION ALL SELECT 'support_tickets', max(ingested_at), 1, 2 FROM support_tickets
    UNION ALL SELECT 'stock_articles', max(ingested_at), 1, 2 FROM stock_articles
    UNION ALL SELECT 'stock_mouvements', max(ingested_at), 1, 2 FROM stock_mouvements
    UNION ALL SELECT 'ventes_remises', max(ingested_at), 7,
    14 FROM first_deliveries WHERE source_file ^@ 'remises_ventes_'
    UNION ALL
    SELECT 'finance_releve_bancaire', max(ingested_at), 1,
    3 FROM first_deliveries WHERE source_file ^@ 'releve_bancaire_'
    UNION ALL SELECT 'finance_factures_recues', max(ingested_at), 1,
    2 FROM first_deliveries WHERE source_file ^@ 'factures_'
    UNION ALL SELECT 'marketing_stats_saas', max(ingested_at), 1, 2 FROM first_deliveries WHERE source_file ^@ 'stats_'
)
SELECT
    source_name,
    last_ingested_at,
    date_diff('microsecond', last_ingested_at, TIMESTAMP '2026-09-03 03:00:00') / 3600e6 AS age_hours,
    CASE
        WHEN age_hours IS NULL OR age_hours > 24 * error_days THEN 'error'
        WHEN age_hours > 24 * warning_days THEN 'warn'
        ELSE 'pass'
    END AS status
FROM loads
