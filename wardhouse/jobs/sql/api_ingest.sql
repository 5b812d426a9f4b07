SELECT base_url, resource_type, fetch_date, page_no, url,
       len(records) AS record_count,
       coalesce(array_to_string([json_extract_string(r, '$.id') FOR r IN records], ','), '') AS record_ids
FROM requested_pages
WHERE has_entries
