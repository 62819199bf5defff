WITH compared AS (
    SELECT CLAVE, split_part(CLAVE, '-', 1) AS SOLUCION,
        CASE WHEN b.CLAVE IS NULL THEN 'added' WHEN a.CLAVE IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
        CASE WHEN change_kind = 'changed' THEN concat_ws(', ',
            if(b.ESTADO IS DISTINCT FROM a.ESTADO, 'ESTADO', NULL),
            if(b.CENTRO IS DISTINCT FROM a.CENTRO, 'CENTRO', NULL),
            if(b.RESPONSABLE_SERVICIO IS DISTINCT FROM a.RESPONSABLE_SERVICIO, 'RESPONSABLE_SERVICIO', NULL),
            if(b.INICIO IS DISTINCT FROM a.INICIO, 'INICIO', NULL),
            if(b.FIN IS DISTINCT FROM a.FIN, 'FIN', NULL),
            if(b.LIMITE IS DISTINCT FROM a.LIMITE, 'LIMITE', NULL),
            if(b.HBS_ESTIMADAS IS DISTINCT FROM a.HBS_ESTIMADAS, 'HBS_ESTIMADAS', NULL),
            if(b.HBS_RESTANTES IS DISTINCT FROM a.HBS_RESTANTES, 'HBS_RESTANTES', NULL)
        ) END AS changed_columns,
        b.ESTADO_AGRUPADO AS state_before, a.ESTADO_AGRUPADO AS state_after, a.FIN::DATE - b.FIN::DATE AS end_shift_days
    FROM clean_issues b FULL JOIN issue_upsert a USING (CLAVE)
)
SELECT * FROM compared
WHERE changed_columns IS DISTINCT FROM '' AND SOLUCION IN (SELECT SOLUCION FROM projects_in_category)
