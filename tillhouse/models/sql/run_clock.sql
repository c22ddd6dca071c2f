-- The time of the run.
SELECT TIMESTAMP '2025-01-01 12:00:00' AS run_at, run_at::DATE AS run_date
