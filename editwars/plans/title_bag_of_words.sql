vocab AS (
    SELECT CAST(row_number() OVER (ORDER BY df DESC, term) - 1 AS INTEGER) AS index, term, df FROM (
        SELECT term, CAST(count(*) AS BIGINT) AS df
        FROM (SELECT DISTINCT entity_id, pos, unnest(tokens) AS term FROM clean_tokens) GROUP BY term)
    WHERE df >= 10 AND df <= 0.95 * (SELECT count(*) FROM clean_tokens)
    ORDER BY df DESC, term LIMIT 100000
),
hits AS (
    SELECT entity_id, pos, v.index, CAST(count(*) AS BIGINT) AS c
    FROM (SELECT entity_id, pos, unnest(tokens) AS t FROM clean_tokens) x JOIN vocab v ON v.term = x.t
    GROUP BY entity_id, pos, v.index
),
docs AS (
    SELECT entity_id, pos, list(index ORDER BY index) AS indices, list(c ORDER BY index) AS counts
    FROM hits GROUP BY entity_id, pos
)
SELECT d.entity_id, d.pos, coalesce(h.indices, []::INTEGER[]) AS indices, coalesce(h.counts, []::BIGINT[]) AS counts
FROM clean_tokens d LEFT JOIN docs h USING (entity_id, pos)
