raw_counts AS (SELECT host, word, CAST(count(*) AS BIGINT) AS count FROM (SELECT host, unnest(tokens) AS word FROM clean_tokens WHERE host IS NOT NULL AND host <> '') GROUP BY host, word),
counts AS (SELECT c.host, CASE WHEN s.word IS NOT NULL THEN s.word ELSE c.word END AS word, CAST(sum(c.count) AS BIGINT) AS count
    FROM raw_counts c LEFT JOIN raw_counts s
      ON s.host = c.host AND c.word LIKE '%s' AND length(c.word) >= 3 AND s.word = substring(c.word, 1, length(c.word) - 1)
    GROUP BY 1, 2),
ranked AS (
    SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
    FROM counts
)
SELECT r.host, r.rank, r.word, r.count, r.count / t.count AS frequency
FROM ranked r JOIN ranked t ON t.host = r.host AND t.rank = 1 WHERE r.rank <= 100
