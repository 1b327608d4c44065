SELECT rev_id, entity_id, entity_title, time_stamp, username, reverts_ind, bots_ind, reverts, bots, nofedits FROM edit_facts
