-- uses: windows_1252_lines, check_fixed_width_files
WITH volumes AS (
    SELECT * FROM check_fixed_width_files
    WHERE expected_width = 63
    QUALIFY rank() OVER (ORDER BY split_part(source_file, '_', 3) DESC) = 1
)
SELECT
    trim(line[1:8]) AS clicod, trim(line[9:38]) AS clinom, trim(line[39:58]) AS clivil, trim(line[59:63]) AS clicp,
    source_file, ingested_at
FROM windows_1252_lines JOIN volumes USING (source_file)
WHERE (SELECT bool_and(loadable) FROM volumes)
