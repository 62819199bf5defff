SELECT SOLUCION, CENTRO, MES, BACKLOG, BLOQUEADA, CERRADA, EN_CURSO, TOTAL_HBS_RESTANTES FROM monthly_effort
