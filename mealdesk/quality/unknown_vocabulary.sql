WITH
    words AS (
        SELECT
            *,
            translate(
                ltrim(replace(value, ' ', ''), '0'),
                'abcdefghijklmnopqrstuvwxyz',
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
            ) AS normal_form
        FROM (
            SELECT 'tag' AS kind, false AS listed, code AS value, tab_id, added_on AS seen
            FROM $tag_entries
            UNION ALL SELECT 'node', false, node, tab_id, created_at FROM bot_events
            UNION ALL SELECT 'tag', true, code, NULL, NULL FROM tag_labels
            UNION ALL SELECT 'node', true, node, NULL, NULL FROM issue_nodes
        )
        WHERE value IS NOT NULL
    )
SELECT
    kind,
    value,
    count(*) AS occurrences,
    count(DISTINCT tab_id) AS order_ids,
    min(seen) AS first_seen,
    max(seen) AS last_seen,
    (SELECT min(value) FROM words WHERE listed AND kind = w.kind AND normal_form = w.normal_form)
        AS suggestion
FROM words w
GROUP BY kind, value, normal_form
HAVING NOT bool_or(listed)
