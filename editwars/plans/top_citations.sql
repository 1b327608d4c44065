SELECT CAST(row_number() OVER (ORDER BY ratio DESC NULLS LAST, entity_id, pos) AS INTEGER) AS rank,
       entity_id, pos, title, url, host, ratio, reverts
FROM scored_citations WHERE title IS NOT NULL ORDER BY ratio DESC NULLS LAST, entity_id, pos LIMIT 50
