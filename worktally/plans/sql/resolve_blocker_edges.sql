SELECT CLAVE_ORIGEN AS CLAVE, edge_pos, CLAVE_BLOQUEO, blocker.ESTADO_AGRUPADO AS blocker_state
FROM dependency_register link
JOIN clean_issues blocker ON blocker.CLAVE = CLAVE_BLOQUEO
WHERE link.ESTADO_AGRUPADO = 'BLOQUEADA'
