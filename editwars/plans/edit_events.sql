SELECT entity_id, rev_id, date_holder, reverts_ind, bots_ind FROM edit_events
