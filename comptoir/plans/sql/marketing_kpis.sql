-- uses: campaign_performance, fact_sends, dim_contact
SELECT
    sum(p.envoyes)::BIGINT AS envoyes,
    sum(p.ouverts)::BIGINT AS ouverts,
    sum(p.clics)::BIGINT AS clics,
    sum(p.ouverts) / nullif(sum(p.envoyes), 0) AS taux_ouverture,
    sum(p.clics) / nullif(sum(p.envoyes), 0) AS taux_clic,
    sum(p.clics) / nullif(sum(p.ouverts), 0) AS ctor,
    avg((coherent_avec_mysql IS TRUE)::INT) AS part_coherentes,
    (SELECT avg((statut = 'INCONNU')::INT) FROM fact_sends) AS part_statut_inconnu,
    (SELECT avg(contact_doublon_probable::INT) FROM dim_contact) AS part_contacts_doublons
FROM campaign_performance p
