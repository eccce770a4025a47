-- uses: load_entry_files
-- with: entry_files = newest_entry_files
SELECT storefront, audit.* FROM load_entry_files audit JOIN newest_entry_files USING (file_name)
