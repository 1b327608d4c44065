SELECT entity_id, ratio, CAST(CASE WHEN ratio >= 0.3 THEN 5 WHEN ratio >= 0.2 THEN 4 WHEN ratio >= 0.1 THEN 3
       WHEN ratio >= 0.05 THEN 2 WHEN ratio >= 0.01 THEN 1 WHEN ratio >= 0 THEN 0 END AS INTEGER) AS ratio_level FROM scores
