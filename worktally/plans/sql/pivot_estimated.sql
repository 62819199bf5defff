SELECT SOLUCION, CENTRO, MES, BACKLOG_EST AS BACKLOG, BLOQUEADA_EST AS BLOQUEADA, CERRADA_EST AS CERRADA,
    EN_CURSO_EST AS EN_CURSO
FROM monthly_effort
