WITH latest AS (
    SELECT * FROM finance_fournisseurs_cdc
    WHERE cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (PARTITION BY fournisseur_id ORDER BY cdc_lsn DESC, cdc_seq DESC, cdc_operation DESC) = 1
)
SELECT
    fournisseur_id, raison_sociale, siren, iban,
    if(latest.cdc_operation = 2, 'insert', 'update_after') AS cdc_operation, cdc_lsn
FROM latest WHERE latest.cdc_operation <> 1
