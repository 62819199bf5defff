-- Each pair of a blocked portfolio issue and an existing blocker, once, with exact effort and the blocker's state.
SELECT DISTINCT r.*, waiting.remaining_seconds, blocker.ESTADO_AGRUPADO AS blocker_state
FROM blocker_report r
JOIN exported_issues waiting ON waiting.CLAVE = r.CLAVE
JOIN exported_issues blocker ON blocker.CLAVE = r.CLAVE_BLOQUEO
