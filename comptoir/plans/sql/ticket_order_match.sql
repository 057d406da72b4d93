-- uses: fact_tickets
SELECT
    strftime(date_creation, '%Y-%m') AS mois,
    count(*) AS nb_cites,
    count(known.cmdnum) AS nb_retrouves,
    nb_retrouves / nb_cites AS taux_retrouves
FROM fact_tickets
LEFT JOIN (SELECT DISTINCT trim(cmdnum, ' ') AS cmdnum FROM ventes_commandes) known ON known.cmdnum = numero_commande
WHERE numero_commande IS NOT NULL AND date_creation >= '2026-01-01' AND date_creation < '2026-09-01'
GROUP BY 1
