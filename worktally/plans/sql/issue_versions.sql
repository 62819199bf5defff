-- The current export row of each issue and its distinct updates, numbered from the oldest.
WITH kept AS (
    SELECT * FROM delivered_versions
    QUALIFY source_pos IS NULL OR source_pos = max(source_pos) OVER (PARTITION BY CLAVE)
)
SELECT *, row_number() OVER in_order AS version_no, lag(state) OVER in_order AS state_before,
    lead(changed_at) OVER in_order AS replaced_at
FROM kept
WINDOW in_order AS (PARTITION BY CLAVE ORDER BY changed_at NULLS FIRST, update_id)
