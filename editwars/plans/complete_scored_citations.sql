SELECT entity_id, pos, entity_title, template, url, title, host, reverts, nofedits, ratio, conflict_score FROM scored_citations WHERE host IS NOT NULL AND title IS NOT NULL AND ratio IS NOT NULL
