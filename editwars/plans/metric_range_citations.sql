SELECT entity_id, pos, entity_title, template, url, title, host, reverts, nofedits, ratio, conflict_score FROM scored_citations WHERE ratio BETWEEN 0.1 AND 0.3
