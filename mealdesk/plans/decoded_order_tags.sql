WITH entries AS $tag_entries
SELECT
    *,
    (SELECT min(added_on) FROM entries WHERE tab_id = e.tab_id AND added_on > e.added_on)
        AS superseded_at
FROM entries e
