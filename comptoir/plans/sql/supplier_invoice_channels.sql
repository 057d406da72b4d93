-- uses: reconcile_invoices
WITH names AS (
    SELECT upper(regexp_replace(raison_sociale, '[^A-Za-z0-9]', '', 'g')) AS name_key, min(fournisseur_id) AS named_id
    FROM dim_supplier WHERE name_key <> '' GROUP BY name_key HAVING count(*) = 1
), invoices AS (
    SELECT coalesce(fournisseur_id, named_id) AS fournisseur_id, canal = 'non_structure' AS scanned, rapprochee,
        if(rapprochee, 0, coalesce(montant_ttc_eur, 0)) AS unmatched_amount
    FROM reconcile_invoices LEFT JOIN names ON name_key = upper(regexp_replace(fournisseur_nom, '[^A-Za-z0-9]', '', 'g'))
)
SELECT
    fournisseur_id,
    raison_sociale,
    count(*) AS nb_factures,
    avg(scanned::INT) AS part_non_structurees,
    count(*) FILTER (NOT rapprochee) AS nb_non_rapprochees,
    count(*) FILTER (NOT rapprochee AND scanned) AS nb_non_rapprochees_non_structurees,
    sum(unmatched_amount)::DECIMAL(28, 2) AS montant_non_rapproche_eur,
    sum(if(scanned, unmatched_amount, 0))::DECIMAL(28, 2) AS montant_non_rapproche_non_structure_eur
FROM invoices LEFT JOIN dim_supplier USING (fournisseur_id)
GROUP BY fournisseur_id, raison_sociale
