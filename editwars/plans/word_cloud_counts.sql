by_host AS (
    SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY reverts DESC NULLS LAST, entity_id, pos) AS INTEGER) AS rank,
           entity_id, pos, title, ratio, reverts
    FROM scored_citations WHERE title IS NOT NULL AND host IS NOT NULL AND host <> ''
),
chosen AS (
    SELECT b.entity_id, b.pos FROM by_host b
    WHERE b.host = 'www.ledgerdaily.example' AND b.rank <= 200 AND b.ratio BETWEEN 0.1 AND 0.3
      AND CAST(('0x' || substr(md5('1:' || CAST(b.entity_id AS VARCHAR) || ':' || CAST(b.pos AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1
),
counts AS (
    SELECT word, CAST(count(*) AS BIGINT) AS count
    FROM (SELECT unnest(t.tokens) AS word FROM clean_tokens t JOIN chosen USING (entity_id, pos)) GROUP BY word
),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM counts)
SELECT r.rank, r.word, r.count, r.count / t.count AS frequency
FROM ranked r CROSS JOIN (SELECT count FROM ranked WHERE rank = 1) t WHERE r.rank <= 100
