-- Shared steps over history_stubs: distinct article edits after 2002 with their
-- revert and bot counts, page totals, edit facts and edit events.
kept_edits AS (
    SELECT page_id AS entity_id, page_title AS entity_title, rev_id,
           rev_timestamp AT TIME ZONE 'UTC' AS time_stamp,
           contributor.username AS username, coalesce(contributor.username, contributor.ip) AS editor, parent_id,
           CAST(coalesce((length(lower(comment._VALUE)) - length(replace(lower(comment._VALUE), 'revert', ''))) // 6, 0) AS BIGINT) AS reverts_ind,
           CAST(coalesce((length(lower(contributor.username)) - length(replace(lower(contributor.username), 'bot', ''))) // 3, 0) AS BIGINT) AS bots_ind,
           file_name
    FROM (SELECT DISTINCT * FROM history_stubs
          WHERE page_ns = 0 AND rev_timestamp > TIMESTAMPTZ '2002-01-01 00:00:00+00')
),
page_totals AS (
    SELECT entity_id,
           arg_max(entity_title, (time_stamp, rev_id, entity_title)) AS entity_title,
           CAST(sum(reverts_ind) AS BIGINT) AS reverts,
           CAST(sum(bots_ind) AS BIGINT) AS bots,
           CAST(count(*) AS BIGINT) AS nofedits
    FROM kept_edits GROUP BY entity_id
),
edit_facts AS (
    SELECT e.rev_id, e.entity_id, e.entity_title, e.time_stamp, e.username, e.reverts_ind, e.bots_ind,
           t.reverts, t.bots, t.nofedits
    FROM kept_edits e JOIN page_totals t USING (entity_id)
),
edit_events AS (
    SELECT entity_id, rev_id, time_stamp AS date_holder, reverts_ind, bots_ind
    FROM edit_facts WHERE reverts IS NOT NULL AND nofedits IS NOT NULL
),
