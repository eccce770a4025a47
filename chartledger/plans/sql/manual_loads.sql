-- uses: load_entry_files
-- with: entry_files = normalized_entry_files
SELECT audit.*, source_file FROM load_entry_files audit JOIN normalized_entry_files USING (file_name)
