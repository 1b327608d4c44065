SELECT infobox, CAST(count(*) AS BIGINT) AS count, avg(reverts) AS reverts_av, avg(ratio_av) AS ratio_av
FROM article_infobox_scores WHERE entity_id IN (SELECT entity_id FROM relevant)
GROUP BY infobox HAVING count(*) >= 4
