-- The settings as of 2026-03-31.
SELECT TIMESTAMP '2023-04-16' AS window_start, 50 AS rare_cutoff
