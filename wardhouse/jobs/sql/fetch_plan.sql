SELECT *, base_url || '/' || resource_type || '?_lastUpdated=' || fetch_date AS url
FROM (SELECT *, DATE '2025-06-30' - unnest([0, 1, 2]) AS fetch_date FROM site_resources)
