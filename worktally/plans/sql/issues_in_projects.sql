SELECT CLAVE, SOLUCION, TITULO FROM portfolio_issues
