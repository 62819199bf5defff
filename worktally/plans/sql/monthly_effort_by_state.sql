SELECT SOLUCION, CENTRO, ESTADO_AGRUPADO, MES, sum(HBS_ESTIMADAS_PRORR) AS HBS_ESTIMADAS_PRORR,
    coalesce(sum(HBS_RESTANTES_PRORR), 0) AS HBS_RESTANTES_PRORR
FROM effort_slices
WHERE CENTRO IS NOT NULL
GROUP BY ALL
