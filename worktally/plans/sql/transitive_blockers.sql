SELECT src AS CLAVE, dst AS CLAVE_BLOQUEO, hops, b.ESTADO_AGRUPADO AS blocker_state,
    dst NOT IN (SELECT e.src FROM open_dependencies e WHERE e.src <> e.dst) AS is_root
FROM open_paths JOIN exported_issues b ON b.CLAVE = dst
WHERE src <> dst AND src IN (SELECT CLAVE FROM issues_in_state)
