SELECT CLAVE, SOLUCION, ESTADO, HBS_RESTANTES FROM portfolio_issues WHERE ESTADO_AGRUPADO = 'BLOQUEADA'
