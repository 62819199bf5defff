SELECT CLAVE_ORIGEN AS CLAVE, RELACION, string_agg(CLAVE_DESTINO, ', ' ORDER BY edge_pos) AS targets
FROM extract_relations
GROUP BY ALL
