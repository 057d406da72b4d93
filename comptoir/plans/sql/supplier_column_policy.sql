-- uses: dim_supplier
WITH served AS (SELECT unnest(['finance', 'direction', 'agent_ia']) AS role_name, * FROM dim_supplier)
SELECT
    role_name, fournisseur_id, raison_sociale, siren_normalise, siren_valide,
    CASE WHEN role_name = 'finance' THEN iban END AS iban, role_name = 'finance' AS iban_granted
FROM served
