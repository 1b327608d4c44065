SELECT entity_id, date_trunc('day', date_holder) AS day, CAST(count(*) AS BIGINT) AS edits,
       CAST(sum(reverts_ind) AS BIGINT) AS reverts
FROM edit_events GROUP BY 1, 2
