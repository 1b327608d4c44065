SELECT entity_id, entity_title, time_stamp, len_text, categories, infoboxes FROM articles
