SELECT CAST(row_number() OVER (ORDER BY nofedits DESC, entity_id) AS INTEGER) AS rank,
       entity_id, entity_title, nofedits, reverts, ratio
FROM relevant WHERE ratio IS NOT NULL ORDER BY nofedits DESC, entity_id LIMIT 50
