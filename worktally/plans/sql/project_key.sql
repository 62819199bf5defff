SELECT CLAVE, SOLUCION FROM exported_issues
