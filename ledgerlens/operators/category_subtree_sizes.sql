WITH RECURSIVE walk AS (
    SELECT id, 0 AS level FROM categories WHERE parent_id IS NULL
    UNION ALL
    SELECT c.id, w.level + 1 FROM categories c JOIN walk w ON c.parent_id = w.id
), pairs AS (
    SELECT id AS ancestor, id AS node FROM walk
    UNION ALL
    SELECT p.ancestor, c.id FROM pairs p JOIN categories c ON c.parent_id = p.node
)
SELECT w.id, CAST(w.level AS INTEGER) AS level, COUNT(*) - 1 AS descendants
FROM walk w JOIN pairs p ON p.ancestor = w.id
GROUP BY w.id, w.level
