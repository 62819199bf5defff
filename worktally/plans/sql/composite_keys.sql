SELECT CLAVE, ICLAVE, SOLUCION || coalesce(CENTRO, '') AS ID FROM exported_issues
