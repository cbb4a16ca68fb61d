WITH RECURSIVE paths AS (
    SELECT category_id, 1 AS depth, category_id AS root_id, [category_id] AS path_ids,
           [regexp_replace(cat_name, '\s+$', '')] AS names
    FROM category WHERE parent_id IS NULL
    UNION ALL
    SELECT c.category_id, p.depth + 1, p.root_id, list_append(p.path_ids, c.category_id),
           list_append(p.names, regexp_replace(c.cat_name, '\s+$', ''))
    FROM category c JOIN paths p ON c.parent_id = p.category_id
)
SELECT category_id, CAST(depth AS INTEGER) AS depth, root_id, path_ids, array_to_string(names, ' > ') AS path_names
FROM paths
