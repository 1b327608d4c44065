vocab AS (
    SELECT CAST(row_number() OVER (ORDER BY df DESC, term) - 1 AS INTEGER) AS index, term, df FROM (
        SELECT term, CAST(count(*) AS BIGINT) AS df
        FROM (SELECT DISTINCT entity_id, pos, unnest(tokens) AS term FROM clean_tokens) GROUP BY term)
    WHERE df >= 10 AND df <= 0.95 * (SELECT count(*) FROM clean_tokens)
    ORDER BY df DESC, term LIMIT 100000
)
SELECT index, term, df FROM vocab
