SELECT
    contact_id, lower(trim(email, ' ')) AS email_normalise, prenom, nom, contains(nom, 'Ã') AS nom_encodage_suspect,
    date_creation, count(*) OVER (PARTITION BY lower(trim(email, ' '))) > 1 AS contact_doublon_probable
FROM marketing_contacts
WHERE ingested_at = (SELECT max(ingested_at) FROM marketing_contacts)
