SELECT entity_id, entity_title, len_text, reverts, bots, nofedits, ratio, ratio_2, ratio_minmax, ratio_2_minmax, conflict_score FROM scores
