SELECT entity_id, CAST(i - 1 AS INTEGER) AS pos, categories[i] AS category
FROM (SELECT entity_id, categories, unnest(range(1, len(categories) + 1)) AS i FROM articles)
