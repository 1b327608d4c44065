SELECT CAST(row_number() OVER (ORDER BY ratio_av DESC NULLS LAST, host) AS INTEGER) AS rank, host, host_count, ratio_av, reverts_av
FROM host_stats ORDER BY ratio_av DESC NULLS LAST, host LIMIT 50
