SELECT a.entity_id, a.entity_title, a.len_text, t.reverts, t.bots, t.nofedits FROM articles a LEFT JOIN page_totals t USING (entity_id)
