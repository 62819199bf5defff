SELECT CLAVE, SOLUCION, ESTADO_AGRUPADO, min(there.dst) AS cycle_key, count(*) AS cycle_size
FROM open_paths there
JOIN open_paths back ON back.src = there.dst AND back.dst = there.src
JOIN exported_issues ON CLAVE = there.src
GROUP BY ALL
