SELECT CLAVE, MES, HBS_ESTIMADAS_PRORR, HBS_RESTANTES_PRORR FROM effort_slices
