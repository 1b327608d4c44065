-- Shared steps over article_xml: pages of the current dump read with regular
-- expressions (the page XML escapes '<' in content, so tags are literal),
-- content articles, citations, scores and scored citations.
page_rows AS (
    SELECT file_name, stream_offset, page_xml,
           CASE WHEN instr(page_xml, '<page>') > 0 AND instr(page_xml, '</page>') > 0
                THEN substring(page_xml, instr(page_xml, '<page>'),
                               length(page_xml) - instr(reverse(page_xml), '>egap/<') + 1 - instr(page_xml, '<page>') + 1)
           END AS body
    FROM article_xml
),
page_parsed AS (
    SELECT *,
           TRY_CAST(trim(regexp_extract(body, '<id>([^<]*)</id>', 1)) AS BIGINT) AS entity_id,
           body IS NOT NULL
             AND length(body) - length(replace(body, '<page>', '')) = 6
             AND length(body) - length(replace(body, '</page>', '')) = 7 AS well_formed
    FROM page_rows
),
page_versions AS (
    SELECT file_name, entity_id,
           replace(replace(replace(replace(replace(regexp_extract(body, '<title>([^<]*)</title>', 1),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS entity_title,
           TRY_CAST(regexp_extract(body, '<ns>([^<]*)</ns>', 1) AS INTEGER) AS ns,
           regexp_matches(body, '<redirect[\s/>]') AS is_redirect,
           TRY_CAST(regexp_extract(body, '<revision>\s*<id>([^<]*)</id>', 1) AS BIGINT) AS rev_id,
           TRY_CAST(regexp_extract(body, '<timestamp>([^<]*)</timestamp>', 1) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS time_stamp,
           regexp_matches(body, '<text[^>]*deleted="deleted"') AS text_deleted,
           replace(replace(replace(replace(replace(regexp_extract(body, '<text(?:\s[^>]*)?>([^<]*)</text>', 1),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS text
    FROM page_parsed WHERE well_formed AND entity_id IS NOT NULL
),
current_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY time_stamp DESC NULLS LAST,
                                     rev_id DESC NULLS LAST, text) AS rn
        FROM page_versions WHERE contains(file_name, '-20190901-pages-articles-multistream'))
    WHERE rn = 1
),
content AS (
    SELECT * FROM current_latest WHERE ns = 0 AND NOT is_redirect AND coalesce(length(text), 0) > 0
),
articles AS (
    SELECT entity_id, entity_title, time_stamp, CAST(length(text) AS BIGINT) AS len_text,
           regexp_extract_all(text, '\[\[Category:([^\r\n][^\]]*)', 1) AS categories,
           regexp_extract_all(text, '\{\{infobox[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}\x{200C}\x{200D}]+)', 1) AS infoboxes,
           regexp_extract_all(regexp_replace(text, '<!--[^\n]*?-->', '', 'g'),
                              '<ref(?:[^>]*[^>/])?>\{\{([^<]*)\}\}</ref', 1) AS bodies
    FROM content
),
citation_bodies AS (
    SELECT entity_id, CAST(i - 1 AS INTEGER) AS pos, bodies[i] AS body
    FROM (SELECT entity_id, bodies, unnest(range(1, len(bodies) + 1)) AS i FROM articles)
),
citation_params AS (
    SELECT entity_id, pos, string_split(body, '|') AS pieces FROM citation_bodies
),
citation_kv AS (
    SELECT entity_id, pos,
           regexp_replace(pieces[1], '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS template_original,
           list_transform(list_filter(pieces[2:], lambda p: contains(p, '=')),
               lambda p: {'k': regexp_replace(split_part(p, '=', 1), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                          'v': regexp_replace(regexp_replace(p, '^[^=]*=', ''), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')}) AS kv
    FROM citation_params
),
citations AS (
    SELECT entity_id, pos, lower(template_original) AS template, template_original,
           coalesce(list_filter(kv, lambda x: x.k = 'url')[-1].v, '') AS url,
           list_filter(kv, lambda x: x.k = 'title')[-1].v AS title,
           CASE WHEN contains(coalesce(list_filter(kv, lambda x: x.k = 'url')[-1].v, ''), '://')
                THEN split_part(regexp_extract(list_filter(kv, lambda x: x.k = 'url')[-1].v, '(?s).*://(.*)', 1), '/', 1)
           END AS host
    FROM citation_kv
),
joined AS (
    SELECT a.entity_id, a.entity_title, a.len_text, t.reverts, t.bots, t.nofedits,
           CASE WHEN t.nofedits IS NULL OR t.nofedits = 0 THEN NULL ELSE t.reverts::DOUBLE / t.nofedits END AS ratio,
           CASE WHEN a.len_text IS NULL OR a.len_text = 0 THEN NULL ELSE t.reverts::DOUBLE / a.len_text END AS ratio_2
    FROM articles a LEFT JOIN page_totals t USING (entity_id)
),
bounds AS (
    SELECT min(ratio) AS lo1, max(ratio) AS hi1, min(ratio_2) AS lo2, max(ratio_2) AS hi2,
           avg(ratio) AS m1, stddev_samp(ratio) AS s1, avg(ratio_2) AS m2, stddev_samp(ratio_2) AS s2
    FROM joined
),
scaled AS (
    SELECT j.*,
           CASE WHEN ratio IS NULL THEN NULL WHEN hi1 = lo1 THEN 0.0 ELSE (ratio - lo1) / (hi1 - lo1) END AS ratio_minmax,
           CASE WHEN ratio_2 IS NULL THEN NULL WHEN hi2 = lo2 THEN 0.0 ELSE (ratio_2 - lo2) / (hi2 - lo2) END AS ratio_2_minmax,
           CASE WHEN ratio IS NULL THEN NULL WHEN s1 IS NULL OR s1 = 0 THEN 0.0 ELSE (ratio - m1) / s1 END AS ratio_z,
           CASE WHEN ratio_2 IS NULL THEN NULL WHEN s2 IS NULL OR s2 = 0 THEN 0.0 ELSE (ratio_2 - m2) / s2 END AS ratio_2_z
    FROM joined j CROSS JOIN bounds
),
scores AS (
    SELECT entity_id, entity_title, len_text, reverts, bots, nofedits, ratio, ratio_2, ratio_minmax, ratio_2_minmax,
           ratio_minmax + ratio_2_minmax AS conflict_score
    FROM scaled WHERE ratio_minmax + ratio_2_minmax IS NOT NULL
),
relevant AS (
    SELECT * FROM scores WHERE reverts > (SELECT avg(reverts) FROM scores)
),
scored_citations AS (
    SELECT c.entity_id, c.pos, s.entity_title, c.template, c.url, c.title, c.host,
           s.reverts, s.nofedits, s.ratio, s.conflict_score
    FROM citations c JOIN scores s USING (entity_id)
),
host_stats AS (
    SELECT host, CAST(count(*) AS BIGINT) AS host_count, avg(ratio) AS ratio_av, avg(reverts) AS reverts_av
    FROM scored_citations WHERE host IS NOT NULL AND host <> '' GROUP BY host
),
article_infobox_scores AS (
    SELECT s.entity_id, b.infobox, s.ratio AS ratio_av, s.reverts
    FROM scores s JOIN (SELECT DISTINCT entity_id, unnest(infoboxes) AS infobox FROM articles) b USING (entity_id)
),
