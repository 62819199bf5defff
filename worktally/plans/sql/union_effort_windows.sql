SELECT DISTINCT CLAVE, SOLUCION, CENTRO, ESTADO_AGRUPADO, INICIO_PRORR, FIN_PRORR, HBS_ESTIMADAS, HBS_RESTANTES
FROM task_days
