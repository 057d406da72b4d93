-- uses: first_deliveries, windows_1252_lines
WITH files AS (
    SELECT source_file, CASE WHEN source_file GLOB 'CLIENTS_*' THEN 63 ELSE 65 END AS expected_width
    FROM first_deliveries
    WHERE source_file GLOB 'CLIENTS_AS400_*.txt' OR source_file GLOB 'CMDES_AS400_*.txt'
)
SELECT
    source_file,
    expected_width,
    count(line) AS nb_lines,
    count(*) FILTER (length(line) <> expected_width) AS nb_bad,
    min(line_no) FILTER (length(line) <> expected_width) AS first_bad_line,
    (arg_min(length(line), line_no) FILTER (length(line) <> expected_width))::INT AS first_bad_width,
    nb_bad = 0 AS loadable
FROM files LEFT JOIN windows_1252_lines USING (source_file)
GROUP BY source_file, expected_width
