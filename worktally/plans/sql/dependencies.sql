-- Each pair of an issue and a key that it depends on, once.
SELECT DISTINCT CLAVE_ORIGEN AS src, CLAVE_DESTINO AS dst FROM blocking_edges
