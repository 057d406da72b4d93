-- uses: dim_contact
WITH sends AS (SELECT *, upper(trim(statut, ' ')) AS code FROM marketing_envois)
SELECT
    envoi_id,
    contact_id,
    EXISTS (SELECT 1 FROM dim_contact k WHERE k.contact_id = sends.contact_id) AS contact_connu,
    campagne_id,
    trim(nom, ' ') AS campagne_nom,
    sends.date_envoi,
    CASE
        WHEN regexp_matches(code, '^(ENVOYE|SENT$)') THEN 'ENVOYE'
        WHEN regexp_matches(code, '^(OUVERT|OPEN)') THEN 'OUVERT'
        WHEN regexp_matches(code, '^(CLIQUE|CLICK)') THEN 'CLIQUE'
        WHEN regexp_matches(code, '^(DESABONNE|UNSUB)') THEN 'DESABONNE'
        ELSE 'INCONNU'
    END AS statut
FROM sends LEFT JOIN marketing_campagnes USING (campagne_id)
