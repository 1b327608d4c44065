vals AS (
    SELECT ratio AS v FROM scored_citations
    WHERE reverts > (SELECT avg(reverts) FROM scored_citations) AND title IS NOT NULL AND ratio IS NOT NULL
),
b AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20.0 AS w FROM vals),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi, w FROM b, range(1, 21) t(i) WHERE lo IS NOT NULL)
SELECT bin, lo + (bin - 1) * w AS bin_lo, lo + bin * w AS bin_hi,
       CAST(count(v) AS BIGINT) AS count
FROM bins LEFT JOIN vals ON
     CASE WHEN hi = lo THEN bin = 1
          ELSE v >= lo + (bin - 1) * w AND (v < lo + bin * w OR (bin = 20 AND v <= hi)) END
GROUP BY bin, lo, w
