SELECT CLAVE, CLAVE_BLOQUEO, TITULO_BLOQUEO FROM blocker_report
