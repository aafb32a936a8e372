-- Stored count snapshots without the row id.
SELECT code, warn_count, error_count, created_time, process_status FROM count_snapshots
