SELECT * FROM issue_upsert
