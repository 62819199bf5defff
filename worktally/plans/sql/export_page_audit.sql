WITH searches AS (
    SELECT search_id, count(*) AS responses FROM issue_pages GROUP BY ALL
), good AS (
    SELECT search_id, count(*) AS good_responses, list(DISTINCT start_at) AS offsets,
        max(TRY_CAST(document ->> '$.total' AS BIGINT)) FILTER (json_type(document, '$.total') = 'UBIGINT')
            AS expected_total
    FROM good_pages
    GROUP BY ALL
), found AS (
    SELECT search_id, count(*) AS found_rows, count(DISTINCT CLAVE) AS found_keys FROM scan_issue_pages GROUP BY ALL
)
SELECT search_id, responses, responses - coalesce(good_responses, 0) AS bad_responses,
    coalesce(len(offsets), 0) AS pages, coalesce(found_rows, 0) AS issue_rows, coalesce(found_keys, 0) AS distinct_keys,
    expected_total,
    len([
        n FOR n IN generate_series(0, coalesce(expected_total, 0), 100) IF NOT list_contains(coalesce(offsets, []), n)
    ]) AS missing_pages,
    coalesce(missing_pages = 0 AND distinct_keys = expected_total, false) AS complete
FROM searches LEFT JOIN good USING (search_id) LEFT JOIN found USING (search_id)
