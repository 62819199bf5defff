WITH notes AS (
    SELECT * REPLACE (translate(trim(CLAVE, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS CLAVE),
        CASE
            WHEN FECHA LIKE '0000%' THEN NULL
            WHEN regexp_full_match(FECHA, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
                THEN TRY_CAST(FECHA AS TIMESTAMP)
            WHEN regexp_full_match(FECHA, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)')
                THEN make_timestamp(epoch_us(TRY_CAST(FECHA AS TIMESTAMPTZ)))
        END AS reviewed_at
    FROM read_report
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY CLAVE) AS n FROM notes
    QUALIFY row_number() OVER (
        PARTITION BY CLAVE ORDER BY reviewed_at DESC NULLS LAST, workbook_id DESC, row_no DESC
    ) = 1
)
SELECT CLAVE, SOLUCION, HBS_RESTANTES, coalesce(n, 0) AS note_count, reviewed_at,
    if(regexp_full_match(HORAS, '-?\d+(\.\d+)?'), TRY_CAST(HORAS AS DOUBLE), NULL) AS revised_hours, REVISOR, NOTA
FROM portfolio_issues LEFT JOIN newest USING (CLAVE)
WHERE ESTADO_AGRUPADO = 'BLOQUEADA'
