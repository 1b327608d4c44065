SELECT category, CAST(count(*) AS BIGINT) AS count, avg(reverts) AS reverts_av, avg(ratio) AS ratio_av
FROM scores s JOIN (SELECT DISTINCT entity_id, unnest(categories) AS category FROM articles) c USING (entity_id)
GROUP BY category
