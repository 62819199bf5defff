SELECT CLAVE AS CLAVE_ORIGEN, edge.edge_pos::INTEGER AS edge_pos, edge.RELACION AS RELACION,
    edge.CLAVE_DESTINO AS CLAVE_DESTINO
FROM (SELECT CLAVE, unnest(edges) AS edge FROM exported_issues)
