wide AS (
    SELECT c.entity_id AS id, c.pos, CAST(b.i - 1 AS INTEGER) AS infobox_pos, a.entity_title, a.len_text, a.time_stamp,
           c.template, c.template_original, c.url, c.title, a.infoboxes[b.i] AS infobox, a.categories
    FROM citations c JOIN articles a USING (entity_id)
    JOIN (SELECT entity_id, unnest(range(1, len(infoboxes) + 1)) AS i FROM articles) b USING (entity_id)
)
SELECT DISTINCT id, entity_title, len_text, time_stamp, categories FROM wide
