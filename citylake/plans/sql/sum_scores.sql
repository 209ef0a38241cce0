-- Per city with a Scores row: summed Overall Score and Fun bar fractions.
WITH a AS (SELECT DISTINCT id_city, tab, attribute, attribute_value FROM stored_attributes WHERE tab = 'Scores')
SELECT id_city,
       sum(CASE WHEN ends_with(lower(attribute), 'overall score') THEN attribute_value END) AS overall_value,
       sum(CASE WHEN ends_with(lower(attribute), 'fun') THEN attribute_value END) AS fun_value
FROM a GROUP BY id_city
