authors AS (SELECT DISTINCT page_id, rev_id, coalesce(contributor.username, contributor.ip) AS editor FROM history_stubs),
pairs AS (
    SELECT e.editor AS reverter, a.editor AS reverted, count(*) AS reverts, count(DISTINCT entity_id) AS pages
    FROM kept_edits e JOIN authors a ON a.page_id = e.entity_id AND a.rev_id = e.parent_id
    WHERE reverts_ind > 0 AND e.editor <> a.editor GROUP BY ALL
)
SELECT p.reverter, p.reverted, p.reverts, p.pages, coalesce(q.reverts, 0) AS returned
FROM pairs p LEFT JOIN pairs q ON q.reverter = p.reverted AND q.reverted = p.reverter
