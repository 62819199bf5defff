-- The issues as exported and as updated, for the reports that are defined over both.
SELECT 'exported' AS snapshot, * FROM exported_issues
UNION ALL
SELECT 'updated' AS snapshot, * FROM updated_issues
