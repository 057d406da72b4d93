-- uses: stage_orders, snapshot_clients
SELECT row_id, cmdnum, o.clicod, date_commande, clinom, clivil, clicp, valid_from
FROM stage_orders o
ASOF LEFT JOIN snapshot_clients v ON v.clicod = o.clicod AND date_commande::TIMESTAMP >= valid_from
