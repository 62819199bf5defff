SELECT SOLUCION, ESTADO_AGRUPADO,
    CASE
        WHEN TIPO IS DISTINCT FROM 'Tarea general' THEN 'not_task'
        WHEN SUBTIPO = 'Hito' THEN 'milestone'
        WHEN HBS_ESTIMADAS IS NULL THEN 'no_estimate'
        WHEN INICIO IS NULL OR FIN IS NULL THEN 'no_dates'
        WHEN FIN::DATE < INICIO::DATE THEN 'inverted'
        WHEN ESTADO_AGRUPADO <> 'CERRADA' AND FIN::DATE < DATE '2024-02-10' THEN 'overdue'
        WHEN CENTRO IS NULL THEN 'no_site'
        ELSE 'reported'
    END AS outcome,
    count(*) AS issue_count, coalesce(sum(HBS_ESTIMADAS), 0) AS register_hours,
    coalesce(sum(spread), 0) AS reported_hours
FROM portfolio_issues
LEFT JOIN (SELECT CLAVE, sum(HBS_ESTIMADAS_PRORR) AS spread FROM effort_slices WHERE CENTRO IS NOT NULL GROUP BY ALL)
    USING (CLAVE)
GROUP BY ALL
