-- uses: watch_incoming_invoices
SELECT
    numero_facture,
    CASE WHEN regexp_full_match(date_facture, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(date_facture AS DATE) END AS date_facture,
    trim(fournisseur_nom, ' ') AS fournisseur_nom,
    nullif(regexp_replace(fournisseur_siren, '[[:space:]]', '', 'g'), '') AS siren_normalise,
    nullif(regexp_extract(montant_ht, '^-?[0-9]{1,16}(\.[0-9]{1,2})?$'), '')::DECIMAL(18, 2) AS montant_ht_eur,
    nullif(regexp_extract(montant_tva, '^-?[0-9]{1,16}(\.[0-9]{1,2})?$'), '')::DECIMAL(18, 2) AS montant_tva_eur,
    nullif(regexp_extract(montant_ttc, '^-?[0-9]{1,16}(\.[0-9]{1,2})?$'), '')::DECIMAL(18, 2) AS montant_ttc_eur,
    canal, source_file, ingested_at
FROM watch_incoming_invoices
