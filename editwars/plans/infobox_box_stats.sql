infobox_stats AS (
    SELECT infobox, CAST(count(*) AS BIGINT) AS count, avg(reverts) AS reverts_av, avg(ratio_av) AS ratio_av
    FROM article_infobox_scores GROUP BY infobox
),
vals AS (SELECT infobox, ratio_av AS v FROM article_infobox_scores WHERE ratio_av IS NOT NULL AND infobox IN (SELECT infobox FROM (SELECT infobox FROM infobox_stats ORDER BY count DESC, infobox LIMIT 8))),
quart AS (
    SELECT infobox, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY infobox
)
SELECT q.infobox, q.n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM quart q JOIN vals USING (infobox)
GROUP BY q.infobox, q.n, q.q1, q.median, q.q3
