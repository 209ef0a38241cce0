-- One row per (url, fetched_at): non-NULL html first, then greater status, then greater html.
SELECT url, w.status AS status, fetched_at, w.html AS html
FROM (SELECT url, fetched_at,
             arg_max({'status': status, 'html': html}, (html IS NOT NULL, coalesce(status, -2147483648), status IS NOT NULL, html)) AS w
      FROM city_pages GROUP BY url, fetched_at)
