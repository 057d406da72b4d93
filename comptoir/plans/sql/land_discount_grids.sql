-- uses: first_deliveries
WITH sheets AS (
    SELECT source_file, ingested_at, regexp_split_to_array(decode(contenu), '\r?\n') AS lines
    FROM first_deliveries WHERE source_file GLOB 'remises_ventes_*.csv'
), numbered AS (
    SELECT source_file, ingested_at, generate_subscripts(lines, 1)::INT AS row_no, unnest(lines) AS line FROM sheets
), split AS (
    SELECT *, [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS cells
    FROM numbered
)
SELECT
    source_file, row_no, cells[1] AS client, cells[2] AS remise, cells[3] AS commentaire, cells[4] AS valable_jusqu_au,
    ingested_at
FROM split WHERE row_no > 2 AND list_count(cells) > 0
