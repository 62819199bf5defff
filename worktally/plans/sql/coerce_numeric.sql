SELECT workbook_id, row_no, HORAS, if(regexp_full_match(HORAS, '-?\d+(\.\d+)?'), TRY_CAST(HORAS AS DOUBLE), 0) AS hours
FROM read_report
