SELECT CLAVE, ESTADO_AGRUPADO, INICIO, FIN, HBS_ESTIMADAS, HBS_RESTANTES
FROM portfolio_issues
WHERE TIPO = 'Tarea general' AND SUBTIPO IS DISTINCT FROM 'Hito'
    AND INICIO IS NOT NULL AND FIN IS NOT NULL AND HBS_ESTIMADAS IS NOT NULL
