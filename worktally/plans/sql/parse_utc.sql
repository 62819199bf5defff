SELECT CLAVE, INICIO, FIN, LIMITE, CREACION, RESOLUCION FROM exported_issues
