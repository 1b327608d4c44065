SELECT entity_id, infobox, ratio_av, reverts FROM article_infobox_scores
