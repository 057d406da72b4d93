-- uses: quality_synthesis
WITH baselines (indicateur, flag, baseline) AS (
    VALUES
        ('clients_doublons', 'est_doublon_probable', 8.9),
        ('siren_invalide', 'siren_valide', 1.3),
        ('contacts_doublons', 'contact_doublon_probable', 5.8)
)
SELECT
    indicateur,
    coalesce((2000 * lignes_flaguees + lignes_totales) // nullif(2 * lignes_totales, 0) * 0.1, 0)::DECIMAL(5, 1)
        AS mesure_pct,
    baseline::DECIMAL(5, 1) AS reference_pct,
    abs(mesure_pct - reference_pct)::DECIMAL(5, 1) AS ecart_points,
    if(ecart_points > 10, 'DERIVE', 'OK') AS statut
FROM baselines JOIN quality_synthesis USING (flag)
