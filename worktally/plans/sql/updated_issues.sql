-- One cleaned row per issue that exists after all updates.
SELECT * FROM issue_versions WHERE replaced_at IS NULL AND NOT is_deleted
