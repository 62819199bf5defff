WITH numbered AS (
    SELECT *,
        count(*) FILTER (state IS DISTINCT FROM state_before) OVER (PARTITION BY CLAVE ORDER BY version_no) AS spell
    FROM issue_versions
), spells AS (
    SELECT CLAVE, spell::INTEGER AS spell_no, state, first(changed_at ORDER BY version_no) AS valid_from,
        count(*) AS version_count
    FROM numbered
    GROUP BY ALL
)
SELECT CLAVE, spell_no, state, valid_from, lead(valid_from) OVER (PARTITION BY CLAVE ORDER BY spell_no) AS valid_to,
    version_count, (epoch_us(valid_to) - epoch_us(valid_from)) / 3600000000 AS hours_in_state
FROM spells
