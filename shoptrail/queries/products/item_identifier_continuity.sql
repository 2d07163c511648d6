WITH named AS (
    SELECT
        trim(regexp_replace(item_name, '[ \t\n\r\f]+', ' ', 'g'), ' ') AS item_name,
        ifnull(list(item_id) FILTER (viewed AND item_id != '(not set)'), []) AS seen,
        ifnull(list(item_id) FILTER (bought AND item_id != '(not set)'), []) AS sold,
        count(*) FILTER (bought) AS purchase_lines
    FROM $labelled_items
    WHERE viewed OR bought
    GROUP BY 1
)
SELECT
    item_name,
    len(list_distinct(seen)) AS viewed_ids,
    len(list_distinct(sold)) AS purchased_ids,
    len(list_intersect(seen, sold)) AS shared_ids,
    purchase_lines,
    len([id FOR id IN sold IF list_contains(seen, id)]) AS linked_purchase_lines,
    linked_purchase_lines / nullif(purchase_lines, 0) AS continuity_rate
FROM named
WHERE item_name NOT IN ('', '(not set)')
