"""Triangle enumeration by intersecting degree-ordered adjacency lists (Chiba and Nishizeki, 1985).

An edge self-join would produce every open wedge, which is quadratic in a hub's degree. Instead, each edge is stored
only at its lower-degree endpoint. With m edges, no list is then longer than sqrt(2m), a hub's list is nearly empty, and
each triangle is found exactly once, by intersecting the lists of its two lowest-ranked vertices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from hopweave.graph.model import orient_edges, remap_endpoints
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import semi_join, skew_join
from hopweave.plans.staging import stage
from hopweave.session import shuffle_partitions

_VERTEX_COLUMNS = ["a", "b", "c"]
_ROLE_COLUMNS = ["one", "other", "common"]


def triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle once as vertices `a` < `b` < `c`, ignoring edge direction."""
    return _enumerate_triangles(_aggregate_vertex_pairs(edges))


def triangle_cycles(edges: DataFrame) -> DataFrame:
    """Return the `triangles` with counts of their `edges` and directed cycles: `forward` (a, b, c) and `backward`.

    Parallel edges are counted individually, but are aggregated before the search, so they add no rows.
    """
    pairs = _aggregate_vertex_pairs(edges)
    triangles_df = _enumerate_triangles(pairs)
    for low, high in ("ab", "bc", "ac"):
        triangles_df = skew_join(
            triangles_df, pairs.toDF(low, high, low + high, high + low), [low, high]
        )
    return triangles_df.selectExpr(
        *_VERTEX_COLUMNS,
        "ab + ba + bc + cb + ac + ca AS edges",
        "ab * bc * ca AS forward",
        "ac * cb * ba AS backward",
    )


def common_neighbours(
    pairs: DataFrame, left_edges: DataFrame, right_edges: DataFrame
) -> DataFrame:
    """Return a row for each distinct pair (`one`, `other`) and each out-neighbour (`common`) its vertices share.

    The two edge sets may differ, as may the three id types, and a vertex may appear in several roles. Each role
    therefore gets its own copy of the vertices, forming a tripartite graph whose triangles are exactly the matches.
    """
    pairs = stage(pairs.select("one", "other").dropna().distinct())
    id_types = dict(
        zip(
            _ROLE_COLUMNS,
            [field.dataType for field in (*pairs.schema, left_edges.schema["dst"])],
            strict=True,
        )
    )

    def tag_edges(edges: DataFrame, src_role: str, dst_role: str) -> DataFrame:
        def tag_endpoint(endpoint: str, role: str) -> Column:
            fields = [
                (col(endpoint) if name == role else lit(None))
                .cast(id_types[name])
                .alias(name)
                for name in _ROLE_COLUMNS
            ]
            return struct(*fields).alias(endpoint)

        return edges.dropna(subset=["src", "dst"]).select(
            tag_endpoint("src", src_role), tag_endpoint("dst", dst_role)
        )

    edge_sets = [tag_edges(pairs.toDF("src", "dst"), "one", "other")]
    for role, edges in (("one", left_edges), ("other", right_edges)):
        edge_sets.append(
            tag_edges(
                semi_join(edges, "src", pairs.select(role).distinct(), role),
                role,
                "common",
            )
        )
    tagged_edges = stage(union_all(edge_sets))
    vertices = orient_edges(tagged_edges, "both").select("src").distinct()
    vertex_ids = stage(vertices.withColumn("number", monotonically_increasing_id()))
    matches = remap_endpoints(
        triangles(remap_endpoints(tagged_edges, vertex_ids)),
        vertex_ids.select("number", "src"),
        _VERTEX_COLUMNS,
    )
    return matches.select(
        *[
            coalesce(*[f"{vertex}.{role}" for vertex in _VERTEX_COLUMNS]).alias(role)
            for role in _ROLE_COLUMNS
        ]
    )


def _aggregate_vertex_pairs(edges: DataFrame) -> DataFrame:
    """Count the edges of each adjacent pair `src` < `dst` by direction: `up` (src to dst) and `down` (dst to src)."""
    non_loop_edges = edges.where("src != dst")
    canonical = non_loop_edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst", "src < dst AS up"
    )
    return stage(
        canonical.groupBy("src", "dst").agg(
            expr("count_if(up) AS up"), expr("count_if(NOT up) AS down")
        )
    )


def _enumerate_triangles(pairs: DataFrame) -> DataFrame:
    degrees = orient_edges(pairs.select("src", "dst"), "both").groupBy("src").count()
    ranked = remap_endpoints(
        pairs, degrees.selectExpr("src", "struct(count AS degree, src AS id)")
    )
    oriented = ranked.selectExpr(
        "least(src, dst).id AS vertex", "greatest(src, dst) AS neighbour"
    )
    adjacency = stage(
        oriented.groupBy("vertex").agg(
            sort_array(collect_list("neighbour"))["id"].alias("above")
        )
    )

    # A few small adjacency lists can produce many triangles, so use an explicit partition count to keep parallelism.
    pivots = adjacency.where("size(above) > 1").repartition(
        shuffle_partitions(pairs.sparkSession), "vertex"
    )
    explode_sql = "posexplode(slice(above, 1, size(above) - 1)) AS (at, vertex)"
    exploded = pivots.selectExpr("vertex AS lowest", "above", explode_sql)
    candidates = exploded.selectExpr(
        "lowest", "vertex", "slice(above, at + 2, size(above)) AS later"
    )
    matches = skew_join(candidates, adjacency, "vertex").withColumn(
        "highest", explode(array_intersect("later", "above"))
    )
    sorted_vertices = sort_array(array("lowest", "vertex", "highest"))
    return matches.select(
        *[
            sorted_vertices[position].alias(name)
            for position, name in enumerate(_VERTEX_COLUMNS)
        ]
    )
