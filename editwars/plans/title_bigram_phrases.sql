pairs AS (
    SELECT tokens[i] AS a, tokens[i + 1] AS b
    FROM (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM clean_tokens WHERE len(tokens) >= 2)
),
n11 AS (SELECT a, b, count(*)::DOUBLE AS n11 FROM pairs GROUP BY a, b),
n1 AS (SELECT a, sum(n11) AS n1 FROM n11 GROUP BY a),
n2 AS (SELECT b, sum(n11) AS n2 FROM n11 GROUP BY b),
tot AS (SELECT sum(n11) AS n FROM n11),
cells AS (
    SELECT a || ' ' || b AS phrase, n11, n1, n2, n,
           [n11, n1 - n11, n2 - n11, n - n1 - n2 + n11] AS o,
           [n1 * n2 / n, n1 * (n - n2) / n, (n - n1) * n2 / n, (n - n1) * (n - n2) / n] AS e
    FROM n11 JOIN n1 USING (a) JOIN n2 USING (b) CROSS JOIN tot WHERE n11 >= 5
),
scored AS (
    SELECT phrase, CAST(n11 AS BIGINT) AS count,
           2 * list_sum(list_transform(range(1, 5), lambda j: CASE WHEN o[j] > 0 THEN o[j] * ln(o[j] / e[j]) ELSE 0 END)) AS llr
    FROM cells
)
SELECT CAST(row_number() OVER (ORDER BY llr DESC, phrase) AS INTEGER) AS rank, phrase, count, llr
FROM scored ORDER BY llr DESC, phrase LIMIT 100
