-- Every stored fetch, unchanged.
SELECT url, status, fetched_at, html FROM city_pages
