SELECT * FROM (
    SELECT *, CLAVE_DESTINO NOT IN (SELECT issue_key FROM issues) AS is_dangling,
        CLAVE_DESTINO = CLAVE_ORIGEN AS is_self,
        CLAVE_DESTINO IN (SELECT issue_key FROM issues) AND NOT EXISTS (
            SELECT 1 FROM extract_relations back
            WHERE back.CLAVE_ORIGEN = link.CLAVE_DESTINO AND back.CLAVE_DESTINO = link.CLAVE_ORIGEN
        ) AS is_one_sided
    FROM (SELECT CLAVE_ORIGEN, RELACION, CLAVE_DESTINO, count(*) AS edge_count FROM extract_relations GROUP BY ALL) link
)
WHERE edge_count > 1 OR is_dangling OR is_self OR is_one_sided
