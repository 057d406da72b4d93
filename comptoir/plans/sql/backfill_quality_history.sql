-- uses: typed_ledger_entries
WITH moments AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-02-01 05:00', TIMESTAMP '2026-09-01 05:00', INTERVAL 1 MONTH))
        AS measured_at
), clients AS (
    FROM moments JOIN ventes_clients ON ingested_at <= measured_at
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY measured_at)
), contacts AS (
    FROM moments JOIN marketing_contacts ON ingested_at <= measured_at
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY measured_at)
), suppliers AS (
    FROM moments JOIN finance_fournisseurs_cdc ON ingested_at <= measured_at WHERE cdc_operation IN (1, 2, 4)
    QUALIFY cdc_operation <> 1 AND 1 = row_number() OVER (
        PARTITION BY measured_at, fournisseur_id ORDER BY cdc_lsn DESC, cdc_seq DESC, cdc_operation DESC)
), entries AS (
    SELECT DISTINCT measured_at, fournisseur_id, numero_facture, montant_ttc_eur, date_ecriture
    FROM moments JOIN typed_ledger_entries ON ingested_at <= measured_at
), verdicts (measured_at, flag_id, at_fault) AS (
    SELECT measured_at, 'Ventes.est_doublon_probable', 1 < count(*) OVER (
        PARTITION BY measured_at, upper(regexp_replace(clinom, '[^A-Za-z0-9]', '', 'g')), trim(clivil, ' '))
    FROM clients
    UNION ALL
    SELECT measured_at, 'Finance.siren_valide',
        NOT regexp_full_match(regexp_replace(coalesce(siren, ''), '[[:space:]]', '', 'g'), '[0-9]{9}')
    FROM suppliers
    UNION ALL
    SELECT measured_at, 'Finance.fournisseur_connu', cdc_lsn IS NULL
    FROM entries LEFT JOIN suppliers USING (measured_at, fournisseur_id)
    UNION ALL
    SELECT measured_at, 'Marketing.contact_doublon_probable',
        1 < count(*) OVER (PARTITION BY measured_at, lower(trim(email, ' ')))
    FROM contacts
), grid AS (
    SELECT measured_at, unnest([
        'Ventes.est_doublon_probable', 'Finance.siren_valide', 'Finance.fournisseur_connu',
        'Marketing.contact_doublon_probable']) AS flag_id
    FROM moments
), measured AS (
    SELECT
        measured_at, flag_id, count(at_fault) AS lignes_totales, count(*) FILTER (at_fault) AS lignes_flaguees,
        ((20000 * lignes_flaguees + lignes_totales) // nullif(2 * lignes_totales, 0) * 0.01)::DECIMAL(5, 2) AS pct_flague
    FROM grid LEFT JOIN verdicts USING (measured_at, flag_id) GROUP BY measured_at, flag_id
)
SELECT *, (pct_flague - lag(pct_flague) OVER (PARTITION BY flag_id ORDER BY measured_at))::DECIMAL(5, 2)
    AS variation_points
FROM measured
