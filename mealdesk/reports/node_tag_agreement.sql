WITH used AS (
    WITH chats AS $tagged_chats
    SELECT node, tags FROM $chats_with_nodes WHERE node IS NOT NULL AND tags IS NOT NULL
)
SELECT
    node,
    tags,
    count(*) AS chats,
    count(*) / (SELECT count(*) FROM used WHERE node = u.node) AS node_share,
    count(*) / (SELECT count(*) FROM used WHERE node = u.node)
        / (SELECT avg((tags = u.tags)::INTEGER) FROM used) AS lift,
    row_number() OVER (PARTITION BY node ORDER BY count(*) DESC, tags) = 1 AS is_top
FROM used u
GROUP BY node, tags
