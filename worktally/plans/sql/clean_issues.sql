SELECT SOLUCION, CENTRO, CLAVE, FASE, TITULO, DESCRIPCION, INICIO, FIN, LIMITE, ACTUALIZACION, ESTADO, CLAVE_MCMI,
    TIPO, SUBTIPO, HBS_ESTIMADAS, HBS_RESTANTES, ESTADO_AGRUPADO, RESPONSABLE_SERVICIO, TIPO_SERVICIO, DIAS,
    PRIORIDAD, AGRUPADOR, JUSTIFICACION_LIMITE, ICLAVE, CREACION, RESOLUCION, source_pos
FROM exported_issues
