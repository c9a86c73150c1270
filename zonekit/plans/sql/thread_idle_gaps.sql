-- Gaps between consecutive merged top-level intervals per thread.
SELECT capture_id, thread_id, prior_max AS gap_start_tsc, start_tsc AS gap_end_tsc, start_tsc - prior_max AS gap_tsc
FROM (__ROOT_INTERVALS__) WHERE start_tsc > prior_max
