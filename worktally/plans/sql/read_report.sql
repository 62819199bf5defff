WITH tab AS (
    SELECT *, first_value(cells) OVER by_row AS header, row_number() OVER by_row AS place
    FROM sheet_rows
    WHERE tab_name = 'SEGUIMIENTO'
    WINDOW by_row AS (PARTITION BY workbook_id ORDER BY row_no)
)
SELECT workbook_id, row_no,
    coalesce(cells[list_position(header, 'CLAVE')], '') AS CLAVE,
    coalesce(cells[list_position(header, 'FECHA')], '') AS FECHA,
    coalesce(cells[list_position(header, 'REVISOR')], '') AS REVISOR,
    coalesce(cells[list_position(header, 'HORAS')], '') AS HORAS,
    coalesce(cells[list_position(header, 'NOTA')], '') AS NOTA
FROM tab
WHERE place > 1
