shards AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(file_name, 'enwiki-20190901-stub-meta-history([0-9]+)\.xml\.gz') THEN 'history'
                WHEN regexp_full_match(file_name, 'enwiki-20190901-pages-articles-multistream([0-9]+)\.xml-p[^/]*\.bz2') THEN 'articles'
           END AS kind,
           CAST(regexp_extract(file_name, '^enwiki-20190901-(?:stub-meta-history|pages-articles-multistream)([0-9]+)', 1) AS INTEGER) AS shard,
           size_bytes
    FROM dump_files
)
SELECT entity_id, arg_max(entity_title, (time_stamp, rev_id, entity_title)) AS entity_title,
       CAST(sum(reverts_ind) AS BIGINT) AS reverts, CAST(sum(bots_ind) AS BIGINT) AS bots,
       CAST(count(*) AS BIGINT) AS nofedits
FROM kept_edits WHERE file_name IN (SELECT file_name FROM shards WHERE kind = 'history')
GROUP BY entity_id
