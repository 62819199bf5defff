SELECT CLAVE_ORIGEN, edge_pos, origin.SOLUCION, origin.ESTADO_AGRUPADO, blocker.CLAVE AS CLAVE_BLOQUEO,
    blocker.TITULO AS TITULO_BLOQUEO, blocker.DESCRIPCION AS DESCRIPCION_BLOQUEO,
    blocker.CREACION::DATE::TIMESTAMP AS INICIO_BLOQUEO, blocker.ACTUALIZACION AS ACTUALIZACION_BLOQUEO,
    blocker.RESPONSABLE_SERVICIO AS RESPONSABLE_BLOQUEO, blocker.TIPO_SERVICIO AS SERVICIO_BLOQUEO
FROM extract_relations
JOIN portfolio_issues origin ON origin.CLAVE = CLAVE_ORIGEN
JOIN clean_issues blocker ON blocker.CLAVE = CLAVE_DESTINO
WHERE RELACION = 'Depende de'
