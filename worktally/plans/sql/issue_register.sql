SELECT i.* EXCLUDE (ICLAVE, CREACION, RESOLUCION, source_pos),
    FECHA_ULTIMO_COMENTARIO, AUTOR_ULTIMO_COMENTARIO, ULTIMO_COMENTARIO, RELACIONES
FROM clean_issues i JOIN attach_last_comment USING (CLAVE) JOIN attach_relations USING (CLAVE)
