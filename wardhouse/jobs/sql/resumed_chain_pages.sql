SELECT base_url, resource_type, fetch_date, page_no, url,
       len(records) AS record_count,
       coalesce(array_to_string([json_extract_string(r, '$.id') FOR r IN records], ','), '') AS record_ids
FROM followed_links
WHERE has_entries
QUALIFY page_no > 50
    AND page_no = min(page_no) OVER (PARTITION BY base_url, resource_type, fetch_date, url)
