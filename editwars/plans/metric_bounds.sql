SELECT metric, CAST(n AS BIGINT) AS n, mn AS min, mx AS max, mean, sd, mean - 0.5 * sd AS lower, mean + 0.5 * sd AS upper FROM (
    SELECT 'reverts' AS metric, count(reverts) AS n, min(reverts)::DOUBLE AS mn, max(reverts)::DOUBLE AS mx, avg(reverts) AS mean, stddev_samp(reverts) AS sd FROM scores
    UNION ALL SELECT 'ratio', count(ratio), min(ratio), max(ratio), avg(ratio), stddev_samp(ratio) FROM scores
    UNION ALL SELECT 'conflict_score', count(conflict_score), min(conflict_score), max(conflict_score), avg(conflict_score), stddev_samp(conflict_score) FROM scores)
