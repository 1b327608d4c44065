SELECT entity_id, entity_title, reverts, nofedits, ratio, conflict_score,
       CAST(CASE WHEN s IS NULL OR s = 0 THEN 3 WHEN conflict_score < m - s THEN 1 WHEN conflict_score < m THEN 2
            WHEN conflict_score < m + s THEN 3 WHEN conflict_score < m + 2 * s THEN 4 ELSE 5 END AS INTEGER) AS rating
FROM relevant CROSS JOIN (SELECT avg(conflict_score) AS m, stddev_samp(conflict_score) AS s FROM relevant)
