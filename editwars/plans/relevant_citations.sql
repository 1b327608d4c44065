SELECT entity_id, pos, entity_title, template, url, title, host, reverts, nofedits, ratio, conflict_score FROM scored_citations WHERE reverts > (SELECT avg(reverts) FROM scored_citations)
