-- The full report (no filters), ordered by rank ascending.
WITH h AS (SELECT DISTINCT id_city, attribute, attribute_value, description FROM stored_attributes WHERE tab = 'Scores' AND (ends_with(lower(attribute), 'overall score') OR ends_with(lower(attribute), 'cost')
  OR ends_with(lower(attribute), 'internet') OR ends_with(lower(attribute), 'fun')
  OR ends_with(lower(attribute), 'safety'))),
j AS (
  SELECT h.id_city, c.name AS city, c.city_rank, co.name AS country, co.continent,
         h.attribute, h.attribute_value, h.description, strip_accents(lower(regexp_replace(replace(h.attribute, chr(160), ' '), '^\s+|\s+$', '', 'g'))) AS attr_key
  FROM h JOIN stored_cities c ON h.id_city = c.id
  JOIN stored_countries co ON c.id_country = co.id
  WHERE co.continent IS NOT NULL
),
p AS (
  SELECT id_city, city_rank AS rank, city, country, continent,
    string_agg(CASE WHEN ends_with(lower(attribute), 'overall score') THEN description END, ',' ORDER BY attr_key, attribute, description) AS overall_score,
    string_agg(CASE WHEN ends_with(lower(attribute), 'cost') THEN description END, ',' ORDER BY attr_key, attribute, description) AS cost,
    string_agg(CASE WHEN ends_with(lower(attribute), 'internet') THEN description END, ',' ORDER BY attr_key, attribute, description) AS internet,
    string_agg(CASE WHEN ends_with(lower(attribute), 'fun') THEN description END, ',' ORDER BY attr_key, attribute, description) AS fun,
    string_agg(CASE WHEN ends_with(lower(attribute), 'safety') THEN description END, ',' ORDER BY attr_key, attribute, description) AS safety,
    sum(CASE WHEN ends_with(lower(attribute), 'overall score') THEN attribute_value END) AS overall_value,
    sum(CASE WHEN ends_with(lower(attribute), 'fun') THEN attribute_value END) AS fun_value
  FROM j GROUP BY id_city, city_rank, city, country, continent
)
SELECT CAST(row_number() OVER (ORDER BY rank ASC NULLS FIRST, strip_accents(lower(regexp_replace(replace(city, chr(160), ' '), '^\s+|\s+$', '', 'g'))) ASC NULLS FIRST, id_city ASC NULLS FIRST) AS INTEGER) AS pos,
       rank, city, country, continent, overall_score, cost, internet, fun, safety
FROM p
