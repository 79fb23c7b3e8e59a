-- The deployed package's features with their positions and fill values.
SELECT position, input.name AS feature, input.fill_value
FROM (SELECT unnest(features) AS input, generate_subscripts(features, 1) AS position FROM ({{deployed_package}}))
