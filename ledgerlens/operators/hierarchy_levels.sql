WITH RECURSIVE walk AS (
    SELECT id, name, parent_id, 0 AS level FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, c.name, c.parent_id, w.level + 1 FROM categories c JOIN walk w ON c.parent_id = w.id
)
SELECT id, name, parent_id, CAST(level AS INTEGER) AS level FROM walk ORDER BY level, name NULLS LAST
