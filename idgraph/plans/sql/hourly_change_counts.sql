-- Distinct changes per UTC hour of change time and operation.
SELECT date_trunc('hour', changed_at) AS window_start, op, count(DISTINCT change_seq) AS n_changes
FROM record_changes GROUP BY 1, 2
