SELECT entity_id, entity_title, reverts, bots, nofedits FROM page_totals
