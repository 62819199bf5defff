SELECT DISTINCT CLAVE_DESTINO AS CLAVE FROM blocking_edges
