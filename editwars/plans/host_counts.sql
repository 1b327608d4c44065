SELECT host, CAST(count(*) AS BIGINT) AS host_count FROM citations WHERE host IS NOT NULL AND host <> '' GROUP BY host ORDER BY host_count DESC, host
