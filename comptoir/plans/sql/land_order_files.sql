-- uses: windows_1252_lines, check_fixed_width_files
SELECT
    trim(line[1:8]) AS clicod, trim(line[9:18]) AS cmdnum, trim(line[19:26]) AS cmddat, trim(line[27:32]) AS artcod,
    trim(line[33:37]) AS qtecmd, trim(line[38:47]) AS prixun, trim(line[48:59]) AS mttht, trim(line[60:65]) AS stcmd,
    source_file, ingested_at
FROM windows_1252_lines JOIN check_fixed_width_files USING (source_file)
WHERE loadable AND expected_width = 65 AND source_file NOT IN (SELECT source_file FROM ventes_commandes)
