SELECT host, CAST(count(*) AS BIGINT) AS host_count, avg(ratio) AS ratio_av, avg(reverts) AS reverts_av
FROM scored_citations
WHERE reverts > (SELECT avg(reverts) FROM scored_citations) AND host IS NOT NULL AND host <> ''
GROUP BY host
