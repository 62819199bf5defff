SELECT src AS CLAVE, dst AS CLAVE_BLOQUEO, i.SOLUCION, greatest(i.INICIO::DATE, DATE '2024-02-10') AS start_day,
    greatest(b.FIN::DATE, DATE '2024-02-10') AS blocker_end_day, blocker_end_day - start_day + 1 AS days_to_move
FROM open_dependencies JOIN portfolio_issues i ON i.CLAVE = src JOIN exported_issues b ON b.CLAVE = dst
WHERE src <> dst AND i.INICIO IS NOT NULL AND b.FIN IS NOT NULL AND start_day <= blocker_end_day
