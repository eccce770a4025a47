-- uses: append_new_snapshots
-- with: entry_files = normalized_entry_files
SELECT * FROM append_new_snapshots
