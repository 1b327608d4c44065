-- Shared steps over citation titles: tokens and tokens without stop words.
title_tokens AS (
    SELECT entity_id, pos, host,
           list_filter(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+', 0),
                       lambda t: length(t) >= 2 AND regexp_matches(t, '^\p{L}')) AS tokens
    FROM scored_citations WHERE title IS NOT NULL
),
stop_list AS (
    SELECT list(word) || ['xx', 'xxxx'] AS stop FROM stopword_list
),
clean_tokens AS (
    SELECT entity_id, pos, host,
           list_filter(tokens, lambda t: NOT list_contains(stop, t)
               AND NOT list_contains(coalesce(regexp_extract_all(lower(host), '[\p{L}\p{Nd}_'']+', 0), []), t)) AS tokens
    FROM title_tokens CROSS JOIN stop_list
),
