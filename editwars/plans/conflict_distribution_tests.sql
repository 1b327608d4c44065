measured AS (
    SELECT 'host' AS kind, host AS value, ratio AS x FROM scored_citations WHERE host <> ''
    UNION ALL SELECT 'infobox', infobox, ratio_av FROM article_infobox_scores
),
cells AS (SELECT kind, value, x, count(*) AS m FROM measured GROUP BY ALL),
levels AS (SELECT kind, x, sum(sum(m)) OVER (PARTITION BY kind ORDER BY x) AS upto FROM cells GROUP BY kind, x),
sizes AS (
    SELECT kind, value, CAST(sum(m) AS BIGINT) AS n, CAST((SELECT sum(m) FROM cells o WHERE o.kind = c.kind) - sum(m) AS BIGINT) AS others
    FROM cells c GROUP BY kind, value
),
shares AS (
    SELECT s.*, l.upto, coalesce((SELECT sum(m) FROM cells c WHERE c.kind = s.kind AND c.value = s.value AND c.x <= l.x), 0) AS own
    FROM sizes s JOIN levels l USING (kind)
)
SELECT kind, value, n, others, max(abs(own / n - (upto - own) / nullif(others, 0))) AS ks,
       max(abs(own / n - (upto - own) / nullif(others, 0))) > 1.358 * sqrt((n + others) / (n::DOUBLE * nullif(others, 0))) AS differs
FROM shares GROUP BY kind, value, n, others
