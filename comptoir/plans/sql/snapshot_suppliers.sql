WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-01-01 05:00:00', TIMESTAMP '2026-09-01 05:00:00', INTERVAL 2 MONTH))
        AS run_at
), observed AS (
    SELECT *, [raison_sociale, siren, iban] AS tracked
    FROM runs JOIN finance_fournisseurs_cdc ON ingested_at <= run_at AND cdc_operation IN (1, 2, 4)
    QUALIFY row_number() OVER (PARTITION BY run_at, fournisseur_id ORDER BY cdc_lsn DESC, cdc_seq DESC,
        cdc_operation DESC) = 1
), changed AS (
    SELECT * FROM observed WHERE cdc_operation <> 1
    QUALIFY lag(tracked) OVER (PARTITION BY fournisseur_id ORDER BY run_at) IS DISTINCT FROM tracked
)
SELECT
    fournisseur_id, run_at AS valid_from, lead(run_at) OVER (PARTITION BY fournisseur_id ORDER BY run_at) AS valid_to,
    raison_sociale, siren, iban, md5(fournisseur_id || '|' || run_at) AS scd_id
FROM changed
