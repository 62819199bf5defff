-- The blocker report of each snapshot.
WITH links AS (
    SELECT snapshot, CLAVE, unnest(edges) AS edge FROM issue_snapshots
), resolved AS (
    SELECT links.CLAVE AS waiting, b.*
    FROM links JOIN issue_snapshots b ON b.snapshot = links.snapshot AND b.CLAVE = edge.CLAVE_DESTINO
    WHERE edge.RELACION = 'Depende de'
)
SELECT i.snapshot, i.SOLUCION, i.CLAVE, i.ESTADO, i.PRIORIDAD, b.CLAVE AS CLAVE_BLOQUEO, b.TITULO AS TITULO_BLOQUEO,
    b.DESCRIPCION AS DESCRIPCION_BLOQUEO, b.CREACION::DATE::TIMESTAMP AS INICIO_BLOQUEO, i.CENTRO, i.HBS_RESTANTES,
    b.RESPONSABLE_SERVICIO AS RESPONSABLE_BLOQUEO, b.TIPO_SERVICIO AS SERVICIO_BLOQUEO,
    DATE '2024-02-10' - b.CREACION::DATE AS DIAS
FROM portfolio_snapshots i LEFT JOIN resolved b ON b.snapshot = i.snapshot AND b.waiting = i.CLAVE
WHERE i.ESTADO_AGRUPADO = 'BLOQUEADA'
