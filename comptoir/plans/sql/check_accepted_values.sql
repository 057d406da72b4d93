-- uses: stage_orders, fact_sends, stage_received_invoices, fact_tickets, fact_stock_movements
WITH offences (model, column_name, bad_value) AS (
    SELECT 'stage_orders', 'statut', statut FROM stage_orders
    WHERE statut NOT IN ('VALIDEE', 'LIVREE', 'ANNULEE', 'INCONNU')
    UNION ALL SELECT 'fact_sends', 'statut', statut FROM fact_sends
    WHERE statut NOT IN ('ENVOYE', 'OUVERT', 'CLIQUE', 'DESABONNE', 'INCONNU')
    UNION ALL SELECT 'stage_received_invoices', 'canal', canal FROM stage_received_invoices
    WHERE canal NOT IN ('facturx', 'non_structure')
    UNION ALL SELECT 'fact_tickets', 'statut', statut FROM fact_tickets
    WHERE statut NOT IN ('ouvert', 'en_cours', 'resolu', 'ferme')
    UNION ALL SELECT 'fact_tickets', 'categorie', categorie FROM fact_tickets
    WHERE categorie NOT IN ('livraison', 'produit', 'facturation', 'autre')
    UNION ALL SELECT 'fact_stock_movements', 'type_mouvement', type_mouvement FROM fact_stock_movements
    WHERE type_mouvement NOT IN ('ENTREE', 'SORTIE', 'INVENTAIRE')
    UNION ALL SELECT 'fact_stock_movements', 'source_mouvement', source_mouvement FROM fact_stock_movements
    WHERE source_mouvement NOT IN ('SCANNER', 'MANUEL', 'SYNC')
)
SELECT *, count(*) AS nb_rows FROM offences GROUP BY ALL
