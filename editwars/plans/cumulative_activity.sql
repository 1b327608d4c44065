SELECT entity_id, rev_id, date_holder, reverts_ind, bots_ind,
       CAST(sum(reverts_ind) OVER w AS BIGINT) AS cum_reverts,
       CAST(sum(bots_ind) OVER w AS BIGINT) AS cum_bots,
       CAST(count(*) OVER w AS BIGINT) AS cum_edits
FROM edit_events
WINDOW w AS (PARTITION BY entity_id ORDER BY date_holder, rev_id)
