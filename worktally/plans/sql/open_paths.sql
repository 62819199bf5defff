-- The least hops from each issue to each that it reaches over open dependencies, itself if it is on a cycle.
WITH RECURSIVE paths(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM open_dependencies
    UNION ALL
    SELECT DISTINCT p.src, e.dst, p.hops + 1
    FROM paths p JOIN open_dependencies e ON e.src = p.dst
    ANTI JOIN recurring.paths seen ON seen.src = p.src AND seen.dst = e.dst
)
SELECT * FROM paths
