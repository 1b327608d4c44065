SELECT DISTINCT rev_id, page_id, page_title, page_ns, redirect_title, parent_id,
       rev_timestamp AT TIME ZONE 'UTC' AS rev_timestamp, contributor, minor, comment, text_bytes, file_name
FROM history_stubs
