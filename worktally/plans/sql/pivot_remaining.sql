SELECT SOLUCION, CENTRO, MES, BACKLOG, BLOQUEADA, CERRADA, EN_CURSO FROM monthly_effort
