-- uses: land_discount_grids
WITH latest AS (
    SELECT
        trim(client, ' ') AS client_nom_saisi, contains(source_file, 'v4') AS is_current, source_file,
        TRY_CAST(regexp_extract(remise, '^-?[0-9]+\.?[0-9]*$') AS DECIMAL(9, 4)) AS pct
    FROM land_discount_grids
    QUALIFY row_number() OVER (
        PARTITION BY client_nom_saisi, is_current ORDER BY ingested_at DESC, source_file DESC, row_no DESC) = 1
)
SELECT
    client_nom_saisi,
    kept.pct AS remise_retenue_pct, kept.source_file AS source_retenue,
    older.pct AS remise_ecartee_pct, older.source_file AS source_ecartee,
    kept.pct - older.pct AS ecart_points
FROM latest kept JOIN latest older USING (client_nom_saisi)
WHERE kept.is_current AND NOT older.is_current AND kept.pct IS DISTINCT FROM older.pct
