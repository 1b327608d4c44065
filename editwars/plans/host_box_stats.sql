vals AS (SELECT host, ratio AS v FROM scored_citations WHERE ratio IS NOT NULL AND host IN (SELECT host FROM (SELECT host FROM host_stats ORDER BY host_count DESC, host LIMIT 8))),
quart AS (
    SELECT host, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY host
)
SELECT q.host, q.n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM quart q JOIN vals USING (host)
GROUP BY q.host, q.n, q.q1, q.median, q.q3
