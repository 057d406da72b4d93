-- uses: match_bank_labels_to_suppliers, fact_ledger_entries
WITH lines AS (
    SELECT b.*, fournisseur_id,
        row_number() OVER (PARTITION BY fournisseur_id, b.montant_eur ORDER BY date_operation NULLS LAST, libelle) AS turn
    FROM stage_bank_lines b LEFT JOIN match_bank_labels_to_suppliers USING (libelle_normalise)
), paid AS (
    SELECT *, row_number() OVER (
        PARTITION BY fournisseur_id, montant_ttc_eur ORDER BY date_ecriture NULLS LAST, ecriture_id) AS turn
    FROM fact_ledger_entries WHERE statut_paiement = 'PAYEE'
)
SELECT
    CASE WHEN p.turn IS NULL THEN 'sans_ecriture' WHEN l.turn IS NULL THEN 'sans_paiement' ELSE 'rapproche' END AS etat,
    coalesce(l.fournisseur_id, p.fournisseur_id) AS fournisseur_id,
    ecriture_id, date_ecriture, montant_ttc_eur, date_operation, libelle, montant_eur,
    (date_operation - date_ecriture)::INT AS delai_jours
FROM lines l
FULL JOIN paid p
    ON l.fournisseur_id = p.fournisseur_id AND -montant_eur = montant_ttc_eur AND l.turn = p.turn
    AND date_operation IS NOT NULL AND date_ecriture IS NOT NULL
