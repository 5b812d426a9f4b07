SELECT base_url, unnest((SELECT list(resource_type) FROM resource_types)) AS resource_type
FROM api_endpoints
