SELECT date_trunc('month', date_holder) AS month, CAST(count(*) AS BIGINT) AS count_u FROM edit_events GROUP BY 1
