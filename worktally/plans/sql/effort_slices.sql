SELECT CLAVE, MES, SOLUCION, CENTRO, ESTADO_AGRUPADO, INICIO_PRORR, FIN_PRORR, DIAS_TOTALES, count(*) AS DIAS_EN_MES,
    min(HBS_ESTIMADAS) * count(*) / min(DIAS_TOTALES) AS HBS_ESTIMADAS_PRORR,
    min(HBS_RESTANTES) * count(*) / min(DIAS_TOTALES) AS HBS_RESTANTES_PRORR
FROM task_days
GROUP BY ALL
