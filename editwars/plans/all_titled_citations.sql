SELECT entity_id, pos, reverts, title, host, nofedits, ratio FROM scored_citations
