SELECT CLAVE, INICIO, FIN, DIAS FROM exported_issues
