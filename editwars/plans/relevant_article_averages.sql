SELECT CAST(count(*) AS BIGINT) AS n, avg(nofedits) AS nofedits_av, avg(reverts) AS reverts_av, avg(ratio) AS ratio_av FROM relevant
