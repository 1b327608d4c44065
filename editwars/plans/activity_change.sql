monthly AS (
    SELECT entity_id, date_trunc('month', date_holder) AS bucket, CAST(count(*) AS BIGINT) AS edits,
           CAST(sum(reverts_ind) AS BIGINT) AS reverts
    FROM edit_events GROUP BY 1, 2
),
lagged AS (
    SELECT *, lag(bucket) OVER w AS pb, lag(edits) OVER w AS pe, lag(reverts) OVER w AS pr
    FROM monthly WINDOW w AS (PARTITION BY entity_id ORDER BY bucket)
)
SELECT entity_id, bucket, edits, reverts,
       CASE WHEN pb IS NULL THEN NULL WHEN pb = bucket - INTERVAL 1 MONTH THEN edits - pe ELSE edits END AS edits_change,
       CASE WHEN pb IS NULL THEN NULL WHEN pb = bucket - INTERVAL 1 MONTH THEN reverts - pr ELSE reverts END AS reverts_change
FROM lagged
