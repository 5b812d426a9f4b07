SELECT base_url, resource_type, fetch_date,
       last(CASE WHEN failed THEN 'error'
                 WHEN NOT has_entries THEN 'empty_page'
                 WHEN next_url IS NULL THEN 'last_page'
                 ELSE 'page_cap' END ORDER BY page_no) AS stop_reason,
       count(*) FILTER (has_entries) AS pages_landed,
       coalesce(sum(len(records)), 0)::BIGINT AS records_landed,
       last(CASE WHEN failed THEN url WHEN has_entries THEN next_url END ORDER BY page_no) AS resume_url
FROM requested_pages
GROUP BY ALL
