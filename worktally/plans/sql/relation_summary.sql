SELECT CLAVE, string_agg(RELACION || ': ' || targets, '; ' ORDER BY RELACION) AS RELACIONES
FROM relation_targets
GROUP BY CLAVE
