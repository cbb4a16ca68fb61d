WITH cat AS (
    SELECT category_id, parent_id, regexp_replace(cat_name, '\s+$', '') AS name FROM category
), gdim AS (
    SELECT g.goods_id, g.goods_name, g.brand, g.price, g.status,
           c3.category_id AS cat3_id, c3.name AS cat3_name, c2.category_id AS cat2_id, c2.name AS cat2_name,
           c1.category_id AS cat1_id, c1.name AS cat1_name
    FROM goods g
    LEFT JOIN cat c3 ON g.category_id = c3.category_id
    LEFT JOIN cat c2 ON c3.parent_id = c2.category_id
    LEFT JOIN cat c1 ON c2.parent_id = c1.category_id
)
SELECT * FROM gdim
