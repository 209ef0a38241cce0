-- Stored rows breaking unique keys, foreign keys or column lengths (NULLs exempt).
WITH attrs AS (SELECT DISTINCT ON (id_city, tab, attribute) * FROM stored_attributes)
SELECT 'cities' AS tbl, 'unique:name' AS rule, k AS row_key
  FROM (SELECT strip_accents(lower(regexp_replace(replace(name, chr(160), ' '), '^\s+|\s+$', '', 'g'))) AS k FROM stored_cities) WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2
UNION ALL SELECT 'cities', 'unique:iata_code', iata_code FROM stored_cities WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) >= 2
UNION ALL SELECT 'countries', 'unique:name', k
  FROM (SELECT strip_accents(lower(regexp_replace(replace(name, chr(160), ' '), '^\s+|\s+$', '', 'g'))) AS k FROM stored_countries) WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2
UNION ALL SELECT 'countries', 'unique:iso2', iso2 FROM stored_countries WHERE iso2 IS NOT NULL GROUP BY iso2 HAVING count(*) >= 2
UNION ALL SELECT 'countries', 'unique:iso3', iso3 FROM stored_countries WHERE iso3 IS NOT NULL GROUP BY iso3 HAVING count(*) >= 2
UNION ALL SELECT 'countries', 'unique:iso_numeric', CAST(iso_numeric AS VARCHAR) FROM stored_countries WHERE iso_numeric IS NOT NULL GROUP BY iso_numeric HAVING count(*) >= 2
UNION ALL SELECT 'cities', 'foreign_key:id_country', CAST(c.id AS VARCHAR) FROM stored_cities c
  WHERE c.id_country IS NOT NULL AND c.id_country NOT IN (SELECT id FROM stored_countries WHERE id IS NOT NULL)
UNION ALL SELECT 'city_attributes', 'foreign_key:id_city', CAST(a.id_city AS VARCHAR) FROM attrs a
  WHERE a.id_city IS NOT NULL AND a.id_city NOT IN (SELECT id FROM stored_cities WHERE id IS NOT NULL)
UNION ALL SELECT 'reviews', 'foreign_key:id_city', CAST(r.id_city AS VARCHAR) FROM stored_reviews r
  WHERE r.id_city IS NOT NULL AND r.id_city NOT IN (SELECT id FROM stored_cities WHERE id IS NOT NULL)
UNION ALL SELECT 'cities', 'length:' || col, CAST(id AS VARCHAR) FROM (
  SELECT id, 'name' AS col, length(name) AS n FROM stored_cities UNION ALL
  SELECT id, 'iata_code', length(iata_code) FROM stored_cities UNION ALL
  SELECT id, 'timezone', length(timezone) FROM stored_cities)
  WHERE n > CASE col WHEN 'name' THEN 100 WHEN 'iata_code' THEN 3 ELSE 100 END
UNION ALL SELECT 'countries', 'length:' || col, CAST(id AS VARCHAR) FROM (
  SELECT id, 'name' AS col, length(name) AS n, 50 AS lim FROM stored_countries UNION ALL
  SELECT id, 'iso2', length(iso2), 2 FROM stored_countries UNION ALL
  SELECT id, 'iso3', length(iso3), 3 FROM stored_countries UNION ALL
  SELECT id, 'fips_code', length(fips_code), 10 FROM stored_countries UNION ALL
  SELECT id, 'phone_prefix', length(phone_prefix), 100 FROM stored_countries)
  WHERE n > lim
UNION ALL SELECT 'city_attributes', 'length:' || col, CAST(id_city AS VARCHAR) FROM (
  SELECT id_city, 'attribute' AS col, length(attribute) AS n FROM attrs UNION ALL
  SELECT id_city, 'description', length(description) FROM attrs UNION ALL
  SELECT id_city, 'url', length(url) FROM attrs)
  WHERE n > 255
