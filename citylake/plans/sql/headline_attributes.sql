-- Stored Scores attributes whose name ends with a headline name, copies once.
SELECT DISTINCT id_city, attribute, attribute_value, description
FROM stored_attributes
WHERE tab = 'Scores' AND (ends_with(lower(attribute), 'overall score') OR ends_with(lower(attribute), 'cost')
  OR ends_with(lower(attribute), 'internet') OR ends_with(lower(attribute), 'fun')
  OR ends_with(lower(attribute), 'safety'))
