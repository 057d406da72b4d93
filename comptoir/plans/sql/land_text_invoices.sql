-- uses: first_deliveries
WITH blocks AS (
    SELECT source_file, ingested_at, unnest(regexp_split_to_array(decode(contenu), '\n\n---\n\n')) AS block
    FROM first_deliveries WHERE source_file GLOB 'factures_non_structurees_*.txt'
), amounts AS (
    SELECT *, regexp_extract(block, 'Montant TTC:\s*([0-9.,?X]+)\s*EUR', 1) AS amount FROM blocks
)
SELECT
    nullif(regexp_extract(block, 'FACTURE N\.\s*(\S+)', 1), '') AS numero_facture,
    nullif(regexp_extract(block, 'Date:\s*(\S+)', 1), '') AS date_facture,
    nullif(regexp_extract(block, 'Fournisseur:\s*(.+)', 1), '') AS fournisseur_nom,
    nullif(regexp_extract(block, 'SIREN:\s*(\S+)', 1), '') AS fournisseur_siren,
    NULL::VARCHAR AS montant_ht,
    NULL::VARCHAR AS montant_tva,
    CASE WHEN regexp_full_match(amount, '[^?X]+') THEN amount END AS montant_ttc,
    'non_structure' AS canal, source_file, ingested_at
FROM amounts WHERE regexp_matches(block, '\S')
