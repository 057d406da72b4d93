-- uses: stage_clients
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(cmddat, '[0-9]{8}')
        THEN NOT (cmddat[1:4] BETWEEN '2020' AND '2035' AND cmddat[5:6] BETWEEN '01' AND '12') END AS day_first
    FROM ventes_commandes
), parsed AS (
    SELECT *, CASE
        WHEN day_first THEN try_strptime(cmddat[1:2] || '/' || cmddat[3:4] || '/' || nullif(cmddat[5:8], '0000'),
            '%d/%m/%Y')
        WHEN NOT day_first THEN try_strptime(cmddat, '%Y%m%d')
    END AS parsed_date
    FROM dated
)
SELECT
    row_id,
    upper(trim(clicod, ' ')) AS clicod,
    trim(cmdnum, ' ') AS cmdnum,
    parsed_date::DATE AS date_commande,
    day_first AS date_format_derive,
    trim(artcod, ' ') AS artcod,
    CASE WHEN regexp_full_match(qtecmd, '-?[0-9]{1,5}') THEN qtecmd::INT END AS qte_commandee,
    CASE WHEN regexp_full_match(prixun, '-?[0-9]{1,12}')
        THEN (prixun::BIGINT * 0.01)::DECIMAL(18, 2) END AS prix_unitaire_eur,
    CASE WHEN regexp_full_match(mttht, '-?[0-9]{1,12}')
        THEN (mttht::BIGINT * 0.01)::DECIMAL(18, 2) END AS montant_ht_eur,
    CASE upper(trim(stcmd, ' '))[1:3]
        WHEN 'VAL' THEN 'VALIDEE' WHEN 'LIV' THEN 'LIVREE' WHEN 'ANN' THEN 'ANNULEE' ELSE 'INCONNU'
    END AS statut,
    EXISTS (SELECT 1 FROM stage_clients c WHERE c.clicod = upper(trim(parsed.clicod, ' '))) AS client_connu
FROM parsed
