-- uses: stage_clients, stage_discounts
-- Every client against every valid, named discount.
WITH clients AS (
    SELECT row_id, clicod, if(clinom_normalise = '', [], list_distinct(
        [substr('  ' || clinom_normalise || ' ', i, 3) FOR i IN range(1, length(clinom_normalise) + 2)])) AS grams
    FROM stage_clients WHERE clinom IS NOT NULL
), discounts AS (
    SELECT client_nom_saisi, remise_pct, if(client_nom_normalise = '', [], list_distinct(
        [substr('  ' || client_nom_normalise || ' ', i, 3) FOR i IN range(1, length(client_nom_normalise) + 2)]))
            AS grams
    FROM stage_discounts WHERE remise_valide AND client_nom_saisi IS NOT NULL
), pairs AS (
    SELECT
        row_id, client_nom_saisi, clicod, remise_pct,
        len(list_intersect(c.grams, d.grams)) AS shared, len(c.grams) + len(d.grams) AS sizes
    FROM clients c, discounts d
)
SELECT row_id, client_nom_saisi, clicod, remise_pct, if(shared = 0, 0, shared / (sizes - shared)) AS score FROM pairs
