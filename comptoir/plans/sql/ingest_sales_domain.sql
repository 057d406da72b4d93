-- uses: land_latest_client_export, land_order_files, land_discount_grids, stage_clients
WITH sizes AS (
    SELECT
        (SELECT count(*) FROM land_latest_client_export) AS clients,
        (SELECT count(*) FROM land_order_files) AS new_orders,
        (SELECT count(*) FROM land_discount_grids) AS discounts,
        unnest([1, 2]) AS run_no
)
SELECT
    run_no, 'ventes_clients' AS raw_table, clients AS rows_loaded,
    coalesce(nullif(clients, 0), (SELECT count(*) FROM stage_clients)) AS rows_stored
FROM sizes
UNION ALL
SELECT run_no, 'ventes_commandes', if(run_no = 1, new_orders, 0),
    new_orders + (SELECT count(*) FROM ventes_commandes) FROM sizes
UNION ALL
SELECT run_no, 'ventes_remises', if(run_no = 1, discounts, 0), discounts FROM sizes
