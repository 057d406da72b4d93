-- uses: land_bank_statements
WITH typed AS (
    SELECT
        CASE WHEN regexp_full_match(date_operation, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN try_strptime(date_operation, '%d/%m/%Y')::DATE END AS date_operation,
        trim(libelle, ' ') AS libelle,
        CASE WHEN regexp_full_match(translate(montant, ', ', '.'), '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN translate(montant, ', ', '.')::DECIMAL(18, 2) END AS montant_eur,
        upper(regexp_replace(regexp_replace(trim(libelle, ' '), '^(VIR|PRLV)\s', ''), '[^A-Za-z0-9]', '', 'g'))
            AS libelle_normalise,
        trim(devise, ' ') AS devise, source_file, ingested_at
    FROM land_bank_statements
)
SELECT * FROM typed
QUALIFY row_number() OVER (
    PARTITION BY date_operation, libelle, montant_eur ORDER BY ingested_at, source_file, devise NULLS LAST) = 1
