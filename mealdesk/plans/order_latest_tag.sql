SELECT tab_id, added_on, label FROM $tag_entries
WHERE tab_id IS NOT NULL AND added_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tab_id ORDER BY added_on DESC, label DESC NULLS LAST) = 1
