SELECT CLAVE, MES, DIAS_EN_MES, DIAS_TOTALES FROM effort_slices
