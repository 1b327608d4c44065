SELECT a.entity_id, CAST(count(c.pos) AS BIGINT) AS link_count
FROM articles a LEFT JOIN citations c ON c.entity_id = a.entity_id AND c.url <> '' GROUP BY a.entity_id
