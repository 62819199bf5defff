-- The dependencies between unclosed issues.
SELECT * FROM dependencies
WHERE src IN (SELECT CLAVE FROM unclosed_issues) AND dst IN (SELECT CLAVE FROM unclosed_issues)
