SELECT entity_id, rev_id, date_holder, reverts_ind, bots_ind FROM edit_events WHERE entity_id IN (5043871) AND year(date_holder) > 2003
