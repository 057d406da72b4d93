-- uses: apply_supplier_changes
SELECT
    fournisseur_id,
    trim(raison_sociale, ' ') AS raison_sociale,
    nullif(regexp_replace(siren, '[[:space:]]', '', 'g'), '') AS siren_normalise,
    trim(iban, ' ') AS iban,
    regexp_full_match(siren_normalise, '[0-9]{9}') AS siren_valide
FROM apply_supplier_changes
