WITH tabs AS (
    SELECT *, first_value(cells) OVER by_row AS header, row_number() OVER by_row AS place,
        max(len(cells)) OVER (PARTITION BY workbook_id, tab_name) AS width
    FROM sheet_rows
    WINDOW by_row AS (PARTITION BY workbook_id, tab_name ORDER BY row_no)
)
SELECT workbook_id, tab_name, row_no, n::INTEGER AS column_no, coalesce(header[n], '') AS column_name,
    coalesce(cells[n], '') AS cell_text
FROM (SELECT *, unnest(generate_series(1, width)) AS n FROM tabs WHERE place > 1)
