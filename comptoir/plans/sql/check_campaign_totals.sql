-- uses: campaign_performance
SELECT campagne_id, envoyes, envoyes_calcules, envoyes - envoyes_calcules AS ecart
FROM campaign_performance WHERE ecart <> 0
