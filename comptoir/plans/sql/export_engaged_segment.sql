-- uses: fact_sends
SELECT contact_id, 'contacts_engages_non_desabonnes' AS nom, count(*) OVER () AS taille_segment
FROM fact_sends
WHERE statut = 'CLIQUE' AND contact_id IS NOT NULL
    AND contact_id NOT IN (SELECT contact_id FROM fact_sends WHERE statut = 'DESABONNE')
GROUP BY contact_id
