-- uses: fact_ledger_entries
WITH writes AS (
    SELECT fournisseur_id, (cdc_lsn, cdc_seq, cdc_operation) AS position, trim(iban, ' ') AS account,
        min(ingested_at) AS read_at
    FROM finance_fournisseurs_cdc WHERE cdc_operation IN (2, 4) GROUP BY ALL
), changed AS (
    SELECT *, lag(account) OVER in_order AS earlier_account FROM writes
    WINDOW in_order AS (PARTITION BY fournisseur_id ORDER BY position)
    QUALIFY row_number() OVER in_order > 1 AND earlier_account IS DISTINCT FROM account
), changes AS (
    SELECT
        position, fournisseur_id, read_at AS valid_from,
        lead(read_at) OVER (PARTITION BY fournisseur_id ORDER BY position) AS valid_to,
        earlier_account AS ancien_iban, account AS nouvel_iban
    FROM changed
), covered AS (
    SELECT c.*, count(ecriture_id) AS nb_ecritures,
        coalesce(sum(e.montant_ttc_eur), 0)::DECIMAL(28, 2) AS montant_ttc_eur
    FROM changes c
    LEFT JOIN fact_ledger_entries e
        ON e.fournisseur_id = c.fournisseur_id
        AND date_ecriture >= valid_from::DATE AND (valid_to IS NULL OR date_ecriture < valid_to::DATE)
    GROUP BY ALL
)
SELECT * EXCLUDE (position) FROM covered
