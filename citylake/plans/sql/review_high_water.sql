-- Latest stored review date per city, with the city's name and its number of reviews.
SELECT r.id_city, c.name, r.last_date, r.reviews
FROM (SELECT id_city, max(published_date) AS last_date, count(*) AS reviews
      FROM stored_reviews GROUP BY id_city HAVING max(published_date) IS NOT NULL) r
LEFT JOIN stored_cities c ON r.id_city = c.id
