infobox_stats AS (
    SELECT infobox, CAST(count(*) AS BIGINT) AS count, avg(reverts) AS reverts_av, avg(ratio_av) AS ratio_av
    FROM article_infobox_scores GROUP BY infobox
)
SELECT * FROM infobox_stats
