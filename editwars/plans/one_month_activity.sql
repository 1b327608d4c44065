SELECT entity_id, date_trunc('month', date_holder) AS month, CAST(count(*) AS BIGINT) AS edits,
       CAST(sum(reverts_ind) AS BIGINT) AS reverts
FROM edit_events WHERE date_trunc('month', date_holder) = TIMESTAMP '2019-08-01 00:00:00' GROUP BY 1, 2
