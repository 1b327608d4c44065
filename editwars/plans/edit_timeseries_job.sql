titled AS (
    SELECT r.entity_title, m.entity_id, m.month, m.edits, m.reverts FROM (
        SELECT entity_id, date_trunc('month', date_holder) AS month, CAST(count(*) AS BIGINT) AS edits,
               CAST(sum(reverts_ind) AS BIGINT) AS reverts
        FROM edit_events GROUP BY 1, 2) m JOIN relevant r USING (entity_id)
)
SELECT entity_title, entity_id, month, edits, reverts FROM titled
