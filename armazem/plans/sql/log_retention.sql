-- Run-log rows kept by a 30-day retention at 2024-03-22 00:00 (cutoff 2024-02-21 00:00).
SELECT * FROM etl_log WHERE starttime IS NULL OR starttime >= TIMESTAMP '2024-02-21 00:00:00'
