-- One row per schedulable portfolio task of each snapshot and day of its window, with that day's share of hours.
WITH windows AS (
    SELECT snapshot, CLAVE, SOLUCION, CENTRO, ESTADO_AGRUPADO, RESPONSABLE_SERVICIO, HBS_ESTIMADAS, HBS_RESTANTES,
        if(ESTADO_AGRUPADO = 'CERRADA', INICIO::DATE, greatest(INICIO::DATE, DATE '2024-02-10')) AS INICIO_PRORR,
        FIN::DATE AS FIN_PRORR,
        FIN_PRORR - INICIO_PRORR + 1 AS DIAS_TOTALES
    FROM portfolio_snapshots
    WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
        AND INICIO IS NOT NULL AND FIN IS NOT NULL AND HBS_ESTIMADAS IS NOT NULL
)
SELECT *, INICIO_PRORR + n::INTEGER AS work_day, strftime(work_day, '%Y-%m') AS MES,
    HBS_ESTIMADAS / DIAS_TOTALES AS estimated, HBS_RESTANTES / DIAS_TOTALES AS remaining
FROM (SELECT *, unnest(range(DIAS_TOTALES)) AS n FROM windows)
