-- uses: load_entry_files
SELECT *, '' AS ingested_at FROM load_entry_files WHERE status != 'rejected'
