-- uses: land_discount_grids
SELECT
    trim(client, ' ') AS client_nom_saisi,
    upper(regexp_replace(client, '[^A-Za-z0-9]', '', 'g')) AS client_nom_normalise,
    regexp_full_match(remise, '-?[0-9]+\.?[0-9]*') AS remise_valide,
    CASE WHEN remise_valide THEN TRY_CAST(remise AS DECIMAL(9, 4)) END AS remise_pct,
    nullif(trim(commentaire, ' '), '') AS commentaire,
    nullif(trim(valable_jusqu_au, ' '), '') AS valable_jusquau,
    source_file AS source_retenue
FROM land_discount_grids
QUALIFY row_number() OVER (
    PARTITION BY trim(client, ' ') ORDER BY contains(source_file, 'v4') DESC, ingested_at DESC, source_file DESC,
    row_no DESC
) = 1
