SELECT entity_id, pos, template, template_original, url, title, host FROM citations
