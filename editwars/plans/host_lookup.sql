ratings AS (
    SELECT host, host_count, ratio_av, CAST(CASE WHEN s IS NULL OR s = 0 THEN 3 WHEN ratio_av < m - s THEN 1 WHEN ratio_av < m THEN 2
            WHEN ratio_av < m + s THEN 3 WHEN ratio_av < m + 2 * s THEN 4 ELSE 5 END AS INTEGER) AS rating
    FROM host_stats CROSS JOIN (SELECT avg(ratio_av) AS m, stddev_samp(ratio_av) AS s FROM host_stats)
)
SELECT * FROM ratings WHERE host = 'www.ledgerdaily.example'
