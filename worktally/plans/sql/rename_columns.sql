SELECT source_pos, issue_key AS CLAVE, summary AS TITULO, description AS DESCRIPCION, status AS ESTADO,
    issuetype AS TIPO, customfield_12001 AS SUBTIPO, priority AS PRIORIDAD, customfield_16301 AS CENTRO,
    customfield_12302 AS INICIO, customfield_12303 AS FIN, customfield_12742 AS LIMITE,
    customfield_16104 AS JUSTIFICACION_LIMITE, created AS CREACION, updated AS ACTUALIZACION, resolved AS RESOLUCION,
    timeoriginalestimate AS HBS_ESTIMADAS, timeestimate AS HBS_RESTANTES, customfield_16100 AS RESPONSABLE_SERVICIO,
    customfield_16000 AS TIPO_SERVICIO, customfield_16002 AS AGRUPADOR
FROM blanks_to_null
