-- uses: typed_ledger_entries
WITH runs (cutoff) AS (
    VALUES (TIMESTAMP '2026-04-01'), (TIMESTAMP '2026-07-01'), (TIMESTAMP 'infinity')
), seen AS (
    SELECT * FROM runs JOIN typed_ledger_entries ON ingested_at < cutoff
    QUALIFY ecriture_id = min(ecriture_id) OVER (
        PARTITION BY cutoff, fournisseur_id, numero_facture, montant_ttc_eur, date_ecriture)
), suppliers AS (
    SELECT cutoff, fournisseur_id, arg_max(cdc_operation, (cdc_lsn, cdc_seq, cdc_operation)) <> 1 AS alive
    FROM runs JOIN finance_fournisseurs_cdc ON ingested_at < cutoff
    WHERE cdc_operation IN (1, 2, 4) GROUP BY ALL
), cursors AS (
    SELECT runs.cutoff, greatest(max(ecriture_id), 0) AS stored_id
    FROM runs LEFT JOIN seen ON seen.cutoff < runs.cutoff GROUP BY 1
)
SELECT
    ecriture_id, fournisseur_id, coalesce(alive, false) AS fournisseur_connu,
    seen.* EXCLUDE (cutoff, ecriture_id, fournisseur_id, ingested_at)
FROM seen JOIN cursors USING (cutoff) LEFT JOIN suppliers USING (cutoff, fournisseur_id)
WHERE ecriture_id > stored_id
