WITH RECURSIVE walk AS (
    SELECT id, id AS root_id, 0 AS level, COALESCE(name, '') AS path FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, w.root_id, w.level + 1, w.path || ' > ' || COALESCE(c.name, '')
    FROM categories c JOIN walk w ON c.parent_id = w.id
)
SELECT id, root_id, CAST(level AS INTEGER) AS level, path FROM walk
