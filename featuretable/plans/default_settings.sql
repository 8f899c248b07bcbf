-- The start of the look-back window, and the rare-level cutoff.
SELECT TIMESTAMP '2022-10-16' AS window_start, 50 AS rare_cutoff
