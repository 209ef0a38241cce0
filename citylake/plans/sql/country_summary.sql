-- Per stored country with cities: city counts, best rank and mean overall score.
WITH s AS (
  SELECT id_city, sum(CASE WHEN ends_with(lower(attribute), 'overall score') THEN attribute_value END) AS overall_value
  FROM (SELECT DISTINCT id_city, tab, attribute, attribute_value FROM stored_attributes WHERE tab = 'Scores')
  GROUP BY id_city)
SELECT co.name AS country, co.continent, count(*) AS cities, count(c.city_rank) AS ranked,
       min(c.city_rank) AS best_rank, avg(s.overall_value) AS avg_overall
FROM stored_cities c JOIN stored_countries co ON c.id_country = co.id
LEFT JOIN s ON s.id_city = c.id
GROUP BY co.id, co.name, co.continent
