SELECT DISTINCT file_name, stream_offset,
       CASE WHEN NOT well_formed THEN 'malformed' ELSE 'no_id' END AS reason, page_xml
FROM page_parsed WHERE NOT well_formed OR entity_id IS NULL
