-- uses: stage_orders, typed_ledger_entries, land_bank_statements, stage_received_invoices, fact_sends, fact_web_events
WITH counts (raw_table, nb_rows, found) AS (
    SELECT 'ventes_commandes', count(*), MAP {
        'day-first date': count(*) FILTER (date_format_derive),
        'no usable date': count(*) - count(date_commande),
        'no usable amount': count(*) - count(montant_ht_eur),
        'unknown status': count(*) FILTER (statut = 'INCONNU')
    } FROM stage_orders
    UNION ALL SELECT 'finance_ecritures', count(*), MAP {
        'decimal comma': (SELECT count(*) FROM finance_ecritures WHERE contains(montant_ttc, ',')),
        'no usable amount': count(*) - count(montant_ttc_eur),
        'no supplier': count(*) - count(fournisseur_id)
    } FROM typed_ledger_entries
    UNION ALL SELECT 'finance_releve_bancaire', count(*), MAP {
        'no usable date': count(*)
            - count(try_strptime(regexp_extract(date_operation, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')),
        'no usable amount': count(*)
            - count(*) FILTER (regexp_full_match(replace(montant, ' ', ''), '-?\d{1,16}([.,]\d\d?)?'))
    } FROM land_bank_statements
    UNION ALL SELECT 'finance_factures_recues', count(*), MAP {
        'no company number': count(*) - count(siren_normalise),
        'no usable amount': count(*) - count(montant_ttc_eur)
    } FROM stage_received_invoices
    UNION ALL SELECT 'marketing_envois', count(*), MAP {
        'unknown status': count(*) FILTER (statut = 'INCONNU'),
        'no contact': count(*) - count(contact_id)
    } FROM fact_sends
    UNION ALL SELECT 'marketing_evenements_web', count(*), MAP {
        'no usable time': count(*) - count(horodatage),
        'no session': count(*) - count(session_id)
    } FROM fact_web_events
), defects AS (
    SELECT raw_table, unnest(map_keys(found)) AS defect, unnest(map_values(found)) AS nb_affected, nb_rows FROM counts
)
SELECT *, ((20000 * nb_affected + nb_rows) // nullif(2 * nb_rows, 0) * 0.01)::DECIMAL(5, 2) AS pct_affected FROM defects
