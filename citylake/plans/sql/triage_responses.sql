-- Each distinct fetch routed by status.
SELECT url, fetched_at, status,
       CASE WHEN status IS NULL OR status BETWEEN 400 AND 599 THEN 'failed' ELSE 'parse' END AS route
FROM (SELECT url, fetched_at,
             arg_max(status, (html IS NOT NULL, coalesce(status, -2147483648), status IS NOT NULL, html)) AS status
      FROM city_pages GROUP BY url, fetched_at)
