versions AS (
    SELECT entity_id, entity_title, ns, rev_id, time_stamp, is_redirect,
           CASE WHEN text_deleted THEN NULL ELSE CAST(length(text) AS BIGINT) END AS len_text,
           regexp_extract(file_name, '^enwiki-([0-9]{8})-', 1) AS dump_date
    FROM page_versions
    WHERE regexp_full_match(file_name, 'enwiki-[0-9]{8}-pages-articles-multistream([0-9]+)\.xml-p[^/]*\.bz2')
)
SELECT entity_id, entity_title, ns, rev_id, time_stamp, is_redirect, len_text, dump_date FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY time_stamp DESC NULLS LAST, rev_id DESC NULLS LAST,
                                 dump_date DESC) AS rn
    FROM versions) WHERE rn = 1
