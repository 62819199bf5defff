SELECT CLAVE, SOLUCION, TITULO, ESTADO FROM exported_issues WHERE CLAVE IN (SELECT CLAVE_BLOQUEO FROM blocker_report)
