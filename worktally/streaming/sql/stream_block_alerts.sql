SELECT update_id, CLAVE, SOLUCION, changed_at, if(state = 'BLOQUEADA', 'blocked', 'released') AS alert, state_before,
    state AS state_after
FROM issue_versions
WHERE update_id IS NOT NULL AND SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
    AND (state = 'BLOQUEADA') <> coalesce(state_before = 'BLOQUEADA', false)
