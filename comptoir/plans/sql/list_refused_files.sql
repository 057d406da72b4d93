-- uses: first_deliveries, check_fixed_width_files
SELECT
    source_file,
    ingested_at,
    CASE
        WHEN NOT loadable
            THEN printf('line %d is %d characters wide, not %d', first_bad_line, first_bad_width, expected_width)
        WHEN source_file GLOB 'factures_facturx_*.xml'
            THEN if(regexp_matches(decode(contenu), '(</Invoices>|<Invoices/>)\s*$'), NULL, 'not well-formed')
        WHEN source_file GLOB 'evenements_web_*.json'
            THEN if(json_valid(decode(contenu)), NULL, 'not a JSON array of objects')
        WHEN source_file GLOB 'stats_*_*_*.json' THEN if(json_valid(decode(contenu)), NULL, 'not valid JSON')
    END AS refusal,
    source_file GLOB 'CLIENTS_AS400_*.txt' AND source_file[:20] < (
        SELECT max(source_file[:20]) FROM first_deliveries WHERE source_file GLOB 'CLIENTS_AS400_*.txt'
    ) AS superseded
FROM first_deliveries LEFT JOIN check_fixed_width_files USING (source_file)
WHERE refusal IS NOT NULL
