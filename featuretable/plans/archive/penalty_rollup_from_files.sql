-- replace penalty_extract by archived_penalties
SELECT * FROM {penalty_rollup}
