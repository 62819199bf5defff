SELECT DISTINCT CLAVE, INICIO_PRORR, FIN_PRORR, DIAS_TOTALES FROM task_days
