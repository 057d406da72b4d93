WITH parsed AS (SELECT ticket_id, TRY_CAST(document_json AS JSON) AS doc FROM support_tickets)
SELECT
    ticket_id,
    coalesce(doc ->> 'client_id', doc ->> 'customer_ref') AS client_id,
    coalesce(json_exists(doc, '$.customer_ref') AND NOT json_exists(doc, '$.client_id'), false) AS schema_ancien,
    nullif(doc ->> 'numero_commande', '') AS numero_commande,
    doc ->> 'categorie' AS categorie,
    doc ->> 'priorite' AS priorite,
    doc ->> 'statut' AS statut,
    TRY_CAST(regexp_extract(doc ->> 'date_creation', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$')
        AS TIMESTAMP)
        AS date_creation,
    TRY_CAST(regexp_extract(doc ->> 'date_derniere_maj', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$')
        AS TIMESTAMP)
        AS date_derniere_maj,
    coalesce(json_array_length(doc, '$.messages'), 0)::INT AS nb_messages,
    TRY_CAST(regexp_extract(doc ->> 'satisfaction', '^-?\d+$') AS INT) AS satisfaction,
    ((epoch_us(date_derniere_maj) - epoch_us(date_creation)) // 86400000000)::INT AS delai_resolution_jours
FROM parsed
