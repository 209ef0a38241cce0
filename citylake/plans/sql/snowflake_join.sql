-- Headline attributes of cities with a stored country that has a continent.
WITH h AS (SELECT DISTINCT id_city, attribute, attribute_value, description FROM stored_attributes WHERE tab = 'Scores' AND (ends_with(lower(attribute), 'overall score') OR ends_with(lower(attribute), 'cost')
  OR ends_with(lower(attribute), 'internet') OR ends_with(lower(attribute), 'fun')
  OR ends_with(lower(attribute), 'safety')))
SELECT h.id_city, c.name AS city, c.city_rank, co.name AS country, co.continent,
       h.attribute, h.attribute_value, h.description
FROM h JOIN stored_cities c ON h.id_city = c.id
JOIN stored_countries co ON c.id_country = co.id
WHERE co.continent IS NOT NULL
