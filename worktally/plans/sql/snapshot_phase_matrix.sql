-- The phase matrix of each snapshot.
WITH tasks AS (
    SELECT snapshot, SOLUCION || CENTRO AS ID, SOLUCION, CENTRO, estimated_seconds,
        CASE ESTADO_AGRUPADO WHEN 'BLOQUEADA' THEN 'BLK' WHEN 'CERRADA' THEN 'CERR' ELSE 'DISP' END AS bucket,
        FASE || '_' || bucket AS cell
    FROM portfolio_snapshots
    WHERE TIPO = 'Tarea general' AND CENTRO IS NOT NULL AND FASE IS NOT NULL
    QUALIFY bool_or(bucket = 'DISP') OVER (PARTITION BY snapshot, SOLUCION, CENTRO)
), wide AS (
    PIVOT tasks ON cell IN (
        'APS_DISP', 'RP_DISP', 'PRE_DISP', 'IMP_DISP', 'ARR_DISP', 'CON_DISP', 'EXT_DISP', 'PN3_DISP',
        'APS_BLK', 'RP_BLK', 'PRE_BLK', 'IMP_BLK', 'ARR_BLK', 'CON_BLK', 'EXT_BLK', 'PN3_BLK',
        'APS_CERR', 'RP_CERR', 'PRE_CERR', 'IMP_CERR', 'ARR_CERR', 'CON_CERR', 'EXT_CERR', 'PN3_CERR'
    )
    USING sum(estimated_seconds)
    GROUP BY snapshot, ID, SOLUCION, CENTRO
)
SELECT snapshot, ID, SOLUCION, CENTRO, (coalesce(COLUMNS('_(DISP|BLK|CERR)$'), 0) // 3600)::BIGINT FROM wide
