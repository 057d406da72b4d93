-- uses: first_deliveries
-- DuckDB reads no XML: patterns stand in for it, and a file counts as well-formed when its root is closed.
WITH documents AS MATERIALIZED (
    SELECT source_file, ingested_at, decode(contenu) AS body
    FROM first_deliveries WHERE source_file GLOB 'factures_facturx_*.xml'
), invoices AS (
    SELECT source_file, ingested_at,
    unnest(regexp_extract_all(replace(body, '&amp;', '&'), '(?s)<Invoice>.*?</Invoice>')) AS invoice
    FROM documents WHERE regexp_matches(body, '</Invoices>\s*$')
), sellers AS (
    SELECT *, regexp_extract(invoice, '(?s)<Seller>.*?</Seller>') AS seller FROM invoices
)
SELECT
    nullif(regexp_extract(invoice, '<InvoiceNumber>([^<]*)</', 1), '') AS numero_facture,
    nullif(regexp_extract(invoice, '<IssueDate>([^<]*)</', 1), '') AS date_facture,
    nullif(regexp_extract(seller, '<Name>([^<]*)</', 1), '') AS fournisseur_nom,
    nullif(regexp_extract(seller, '<SIREN>([^<]*)</', 1), '') AS fournisseur_siren,
    nullif(regexp_extract(invoice, '>([^<>]*)</TaxableAmount>', 1), '') AS montant_ht,
    nullif(regexp_extract(invoice, '>([^<>]*)</TaxAmount>', 1), '') AS montant_tva,
    nullif(regexp_extract(invoice, '>([^<>]*)</GrandTotalAmount>', 1), '') AS montant_ttc,
    'facturx' AS canal, source_file, ingested_at
FROM sellers
