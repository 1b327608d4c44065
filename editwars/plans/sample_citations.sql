SELECT entity_id, pos, entity_title, template, url, title, host, reverts, nofedits, ratio, conflict_score FROM scored_citations WHERE CAST(('0x' || substr(md5('1:' || CAST(entity_id AS VARCHAR) || ':' || CAST(pos AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
