-- Both request logs as one.
SELECT 'page' AS source, url, fetch_id AS id, fetched_at, status, coalesce(html, '') AS content FROM page_fetches
UNION ALL
SELECT 'api', url, response_id, fetched_at, status, coalesce(body, '') FROM api_responses
