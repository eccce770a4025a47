SELECT *, regexp_extract(file_name, '^chart_entries_(.*)_[^_]*$', 1) AS storefront
FROM entry_files
WHERE file_name SIMILAR TO 'chart_entries_.*_[^_]*\.jsonl'
QUALIFY row_number() OVER (PARTITION BY storefront ORDER BY modified_at DESC, file_name DESC) = 1
