SELECT CLAVE, SOLUCION, CENTRO, LIMITE, JUSTIFICACION_LIMITE,
    if(ESTADO_AGRUPADO = 'CERRADA', RESOLUCION, FIN)::DATE AS finish_day,
    LIMITE::DATE - finish_day AS slack_days,
    CASE
        WHEN ESTADO_AGRUPADO <> 'CERRADA' AND LIMITE::DATE < DATE '2024-02-10' THEN 'breached'
        WHEN finish_day IS NULL THEN 'unknown'
        WHEN ESTADO_AGRUPADO = 'CERRADA' THEN if(slack_days < 0, 'missed', 'met')
        ELSE if(slack_days < 0, 'at_risk', 'on_track')
    END AS verdict
FROM portfolio_issues
WHERE LIMITE IS NOT NULL
