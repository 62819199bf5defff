SELECT CLAVE, ESTADO, ESTADO_AGRUPADO FROM exported_issues
