-- Each artifact and package that it reaches, itself included if it is on a cycle, with the least number of edges.
WITH RECURSIVE reached (dependent, dependency, hops) USING KEY (dependent, dependency) AS (
    SELECT src, dst, 1 FROM dependency_edges
    UNION ALL
    SELECT DISTINCT r.dependent, dst, r.hops + 1
    FROM reached r JOIN dependency_edges ON src = r.dependency
    ANTI JOIN recurring.reached known ON known.dependent = r.dependent AND known.dependency = dst
)
SELECT * FROM reached
