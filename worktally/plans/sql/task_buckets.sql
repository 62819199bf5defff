SELECT CLAVE, SOLUCION, CENTRO, FASE, HBS_ESTIMADAS,
    CASE ESTADO_AGRUPADO WHEN 'BLOQUEADA' THEN 'BLK' WHEN 'CERRADA' THEN 'CERR' ELSE 'DISP' END AS bucket
FROM portfolio_issues
WHERE TIPO = 'Tarea general'
