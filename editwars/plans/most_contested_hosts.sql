SELECT host, host_count, ratio_av FROM host_stats ORDER BY ratio_av DESC, host LIMIT 20
