infobox_stats AS (
    SELECT infobox, CAST(count(*) AS BIGINT) AS count, avg(reverts) AS reverts_av, avg(ratio_av) AS ratio_av
    FROM article_infobox_scores GROUP BY infobox
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, infobox) AS INTEGER) AS rank, infobox, count, reverts_av, ratio_av
FROM infobox_stats ORDER BY count DESC, infobox LIMIT 200
