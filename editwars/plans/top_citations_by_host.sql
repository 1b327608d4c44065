by_host AS (
    SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY reverts DESC NULLS LAST, entity_id, pos) AS INTEGER) AS rank,
           entity_id, pos, title, ratio, reverts
    FROM scored_citations WHERE title IS NOT NULL AND host IS NOT NULL AND host <> ''
)
SELECT * FROM by_host WHERE rank <= 200
