-- Stored cities whose country is stored (no filters given).
SELECT c.id, c.name, c.city_rank, co.name AS country, co.continent
FROM stored_cities c JOIN stored_countries co ON c.id_country = co.id
