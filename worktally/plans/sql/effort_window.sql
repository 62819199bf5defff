SELECT *, if(ESTADO_AGRUPADO = 'CERRADA', INICIO::DATE, greatest(INICIO::DATE, DATE '2024-02-10')) AS INICIO_PRORR,
    FIN::DATE AS FIN_PRORR
FROM schedulable_tasks
