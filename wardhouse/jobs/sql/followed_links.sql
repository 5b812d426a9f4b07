-- Every chain of a run, followed one link at a time. Beyond the page cap, loops are not repeated.
WITH RECURSIVE answered AS (
    SELECT url, TRY_CAST(body AS JSON) AS bundle FROM api_responses WHERE http_status < 400
), bundles AS (
    SELECT url,
           coalesce(json_array_length(bundle, '$.entry'), 0) > 0 AS has_entries,
           [r FOR r IN json_extract(bundle, '$.entry[*].resource') IF json_type(r) <> 'NULL'] AS records,
           nullif([json_extract_string(l, '$.url') FOR l IN json_extract(bundle, '$.link[*]')
                   IF json_extract_string(l, '$.relation') = 'next'][1], '') AS next_url
    FROM answered
    WHERE json_type(bundle) = 'OBJECT'
), requests AS (
    SELECT base_url, resource_type, fetch_date, 1 AS page_no, url, [url] AS visited FROM fetch_plan
    UNION ALL
    SELECT base_url, resource_type, fetch_date, page_no + 1, next_url, visited || [next_url]
    FROM requests JOIN bundles USING (url)
    WHERE has_entries AND next_url IS NOT NULL AND (page_no < 50 OR next_url NOT IN visited)
)
SELECT *, has_entries IS NULL AS failed FROM requests LEFT JOIN bundles USING (url)
