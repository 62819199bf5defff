-- One cleaned row per issue of the full export.
SELECT * FROM issue_versions WHERE source_pos IS NOT NULL
