-- uses: dim_client, stage_discounts
WITH counts AS (
    SELECT
        count(*) AS nb_clients,
        count(*) FILTER (est_doublon_probable) AS nb_doublons,
        count(remise_pct) AS nb_clients_remises,
        (SELECT count(*) FROM stage_discounts WHERE remise_valide) AS nb_remises,
        count(DISTINCT remise_source_nom) AS nb_remises_rapprochees
    FROM dim_client
)
SELECT
    *,
    nb_doublons / nullif(nb_clients, 0) AS part_doublons,
    nb_clients_remises / nullif(nb_clients, 0) AS part_clients_remises,
    nb_remises_rapprochees / nullif(nb_remises, 0) AS part_remises_rapprochees
FROM counts
