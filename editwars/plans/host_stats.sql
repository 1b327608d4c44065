SELECT host, host_count, ratio_av, reverts_av FROM host_stats
