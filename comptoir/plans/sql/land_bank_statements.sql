-- uses: windows_1252_lines
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
    ] AS cells
    FROM windows_1252_lines
    WHERE source_file GLOB 'releve_bancaire_*.csv' AND line_no > 1 AND line <> ''
)
SELECT cells[1] AS date_operation, cells[2] AS libelle, cells[3] AS montant, cells[4] AS devise, source_file,
    ingested_at
FROM split
