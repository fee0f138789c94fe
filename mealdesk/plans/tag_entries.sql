-- The snapshot's entries with their labels.
SELECT tab_id, entry.code AS code, label, entry.added_on AS added_on
FROM (SELECT tab_id, unnest(tag_list) AS entry FROM order_tags)
LEFT JOIN tag_labels ON entry.code = tag_labels.code
