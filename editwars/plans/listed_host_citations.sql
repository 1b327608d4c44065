SELECT entity_id, pos, entity_title, template, url, title, host, reverts, nofedits, ratio, conflict_score FROM scored_citations WHERE host IN (SELECT host FROM host_groups WHERE group_name = 'top_news')
