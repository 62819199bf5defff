-- The days of the exported tasks.
SELECT * FROM snapshot_task_days WHERE snapshot = 'exported'
