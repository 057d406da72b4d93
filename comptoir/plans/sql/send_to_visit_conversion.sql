-- uses: fact_sends, fact_web_events
SELECT
    c.campagne_id,
    count(DISTINCT envoi_id) AS nb_envois,
    count(DISTINCT envoi_id) FILTER (statut = 'CLIQUE') AS nb_clics,
    count(DISTINCT envoi_id) FILTER (statut = 'CLIQUE' AND horodatage IS NOT NULL) AS nb_visites,
    count(DISTINCT envoi_id) FILTER (statut = 'CLIQUE' AND type_evenement = 'form_submit') AS nb_conversions
FROM marketing_campagnes c
LEFT JOIN fact_sends s ON s.campagne_id = c.campagne_id
LEFT JOIN fact_web_events e
    ON e.contact_id = s.contact_id AND e.utm_campaign = trim(c.utm_campaign, ' ')
    AND horodatage::DATE BETWEEN s.date_envoi AND s.date_envoi + 2
GROUP BY c.campagne_id
