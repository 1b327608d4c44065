SELECT CAST(row_number() OVER (ORDER BY count DESC, host) AS INTEGER) AS rank, host, count FROM (
    SELECT host, CAST(count(*) AS BIGINT) AS count FROM scored_citations
    WHERE CAST(('0x' || substr(md5('1:' || CAST(entity_id AS VARCHAR) || ':' || CAST(pos AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.1 AND ratio BETWEEN 0.1 AND 0.3 AND host IS NOT NULL AND host <> ''
    GROUP BY host) ORDER BY count DESC, host LIMIT 20
