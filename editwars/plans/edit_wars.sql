reverts AS (
    SELECT *, CASE WHEN epoch_us(time_stamp) - epoch_us(lag(time_stamp) OVER (PARTITION BY entity_id ORDER BY time_stamp)) <= 86400000000
              THEN 0 ELSE 1 END AS starts
    FROM kept_edits WHERE reverts_ind > 0
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY entity_id ORDER BY time_stamp) AS stretch FROM reverts),
stretches AS (
    SELECT entity_id, min(time_stamp) AS first_revert, max(time_stamp) AS last_revert, count(*) AS reverts, count(DISTINCT editor) AS editors
    FROM numbered GROUP BY entity_id, stretch
)
SELECT s.entity_id, any_value(t.entity_title) AS entity_title, first_revert, last_revert, any_value(s.reverts) AS reverts,
       any_value(editors) AS editors, count(*) AS edits
FROM stretches s JOIN page_totals t USING (entity_id)
JOIN kept_edits e ON e.entity_id = s.entity_id AND e.time_stamp BETWEEN first_revert AND last_revert
WHERE editors >= 2 GROUP BY s.entity_id, first_revert, last_revert
