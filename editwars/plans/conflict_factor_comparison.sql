pairs AS (
    SELECT 'infobox' AS kind, infobox AS value, ratio_av AS x FROM article_infobox_scores
    UNION ALL SELECT 'category', category, ratio FROM scores JOIN (SELECT DISTINCT entity_id, unnest(categories) AS category FROM articles) USING (entity_id)
    UNION ALL SELECT 'host', host, ratio FROM (SELECT DISTINCT entity_id, host, ratio FROM scored_citations WHERE host <> '')
),
kept AS (SELECT *, avg(x) OVER (PARTITION BY kind, value) AS own FROM pairs QUALIFY count(*) OVER (PARTITION BY kind, value) >= 5),
per_value AS (SELECT kind, value, avg(x) AS mean, quantile_cont(x, 0.75) AS upper FROM kept GROUP BY kind, value),
spread AS (SELECT kind, count(*) AS groups, var_samp(mean) AS mean_variance, var_samp(upper) AS upper_variance FROM per_value GROUP BY kind),
sums AS (SELECT kind, count(*) AS n, var_pop(x) * count(*) AS t, sum((x - own) ** 2) AS w, min(x) = max(x) AS flat FROM kept GROUP BY kind)
SELECT kind, groups, n, mean_variance, upper_variance AS upper_quartile_variance,
       CASE WHEN groups > 1 AND n > groups AND NOT flat THEN 1 - (w / (n - groups)) / (t / (n - 1)) END AS explained
FROM spread JOIN sums USING (kind)
