wide AS (
    SELECT c.entity_id AS id, c.pos, CAST(b.i - 1 AS INTEGER) AS infobox_pos, a.entity_title, a.len_text, a.time_stamp,
           c.template, c.template_original, c.url, c.title, a.infoboxes[b.i] AS infobox, a.categories
    FROM citations c JOIN articles a USING (entity_id)
    JOIN (SELECT entity_id, unnest(range(1, len(infoboxes) + 1)) AS i FROM articles) b USING (entity_id)
),
hosted AS (
    SELECT CASE WHEN contains(w.url, '://') THEN split_part(regexp_extract(w.url, '(?s).*://(.*)', 1), '/', 1) END AS host,
           s.ratio, s.reverts
    FROM wide w JOIN scores s ON s.entity_id = w.id
)
SELECT host, CAST(count(*) AS BIGINT) AS host_count, avg(ratio) AS ratio_av, avg(reverts) AS reverts_av
FROM hosted WHERE host IS NOT NULL AND host <> '' GROUP BY host
