SELECT CLAVE, MES, INICIO_PRORR, FIN_PRORR FROM effort_slices
