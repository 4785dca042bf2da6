"""Join strategies for pattern matching, with two optimisations that keep intermediate results small.

A pattern with a selective hop is reduced first (Yannakakis, "Algorithms for Acyclic Database Schemes", 1981): a
backward pass of semi-joins finds the candidate vertices from which the rest of the pattern can be matched. The forward
joins use only those candidates, so they never produce a row that has no matching edge in a later hop.

A vertex adjacent to two bound vertices, such as the last vertex of a cycle, is matched against their common neighbours.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from hopweave.functions.columns import sql_name
from hopweave.graph.model import Direction, PropertyGraph, orient_edges
from hopweave.graph.triangles import common_neighbours
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import JoinSide, semi_join, skew_join, tiled_join_on
from hopweave.plans.staging import stage

AdjacencyKey = tuple[str, Direction]
# Maps each vertex alias to DataFrames of `id`s. A matching vertex must appear in all of them.
CandidateVertices = Mapping[str, Sequence[DataFrame]]

_OPPOSITE_DIRECTION = {"out": "in", "in": "out"}


class Matches(NamedTuple):
    """Partial matches: the `rows`, the aliases whose vertex is `unique` across rows, and the row `identity` columns."""

    rows: DataFrame
    unique: frozenset[str]
    identity: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class Hop:
    """A traversal from the vertex aliased `near` to the vertex aliased `far`, over edges aliased `step`.

    Edge properties are needed only if the edge is `named`. A hop `closes` a cycle if `far` is already bound. See
    `Match.hop` for the other fields.
    """

    graph: PropertyGraph
    ways: Sequence[AdjacencyKey]
    near: str
    far: str
    far_label: str
    step: str
    named: bool
    where: Column
    only: Column | None
    optional: bool
    closes: bool

    def edges(self) -> DataFrame:
        return steps(self.graph, self.ways)

    def vertices(self, candidates: CandidateVertices) -> DataFrame:
        return filter_by_id_sets(
            self.graph.vertices(self.far_label), candidates.get(self.far, ())
        ).alias(self.far)

    def arrivals(self, edges: DataFrame, candidates: CandidateVertices) -> DataFrame:
        """Join edges to their candidate destination vertices and apply `only`, independently of earlier hops."""
        return skew_join(
            edges.alias(self.step),
            self.vertices(candidates),
            self._arrives & self._selected,
        )

    def foreign_key(self) -> tuple[str, str] | None:
        """Return the join keys of the `near` and `far` vertices if the hop is a single foreign key join, else None."""
        (label, direction), *other_keys = self.ways
        columns = self.graph.edge_labels[label].join_columns
        if columns is None or other_keys or self.named or self.closes:
            return None
        return columns if direction == "out" else columns[::-1]

    def fans_out(self) -> bool:
        """Return whether this hop can expand one input row into many output rows."""
        join_keys = self.foreign_key()
        return not self.closes and (join_keys is None or join_keys[1] != "id")

    def join(
        self,
        matches: Matches,
        candidates: CandidateVertices,
        remaining_hops: Sequence["Hop"],
    ) -> Matches:
        """Extend the matches by this hop, using `remaining_hops` to help choose the join strategy."""
        if self.closes:
            condition = (
                (self._here == self._departure)
                & self._arrives
                & self._selected
                & self.where
            )
            joined = skew_join(
                matches.rows, self.edges().alias(self.step), condition, self._how
            )
            return Matches(joined, frozenset(), matches.identity)
        closing_hop = self._closing_hop(remaining_hops)
        if self.foreign_key() and not closing_hop:
            return self._join_by_foreign_key(matches, candidates)

        may_be_tiled = self.near not in matches.unique or any(
            hop.fans_out() for hop in remaining_hops
        )
        edges, edge_id_columns = (
            self._identified(self.edges()) if may_be_tiled else (self.edges(), [])
        )
        salt_columns = [f"{self.step}.dst", *edge_id_columns]
        if closing_hop:
            joined = self._join_among_common_neighbours(
                matches, self.arrivals(edges, candidates), salt_columns, closing_hop
            )
        elif self.optional or candidates:
            joined = self._fan_out(
                matches,
                JoinSide(
                    self.arrivals(edges, candidates), [self._departure], salt_columns
                ),
                self.where,
            )
        elif all(key in self.graph.adjacencies for key in self.ways):
            joined = self._join_in_place(matches)
        else:
            with_edges = self._fan_out(
                matches,
                JoinSide(edges.alias(self.step), [self._departure], salt_columns),
                lit(True),
            )
            joined = skew_join(
                with_edges, self.vertices(candidates), self._arrives & self.where
            )
        return Matches(
            joined, frozenset(), (*matches.identity, f"{self.far}.id", *edge_id_columns)
        )

    @property
    def _how(self) -> str:
        return "left" if self.optional else "inner"

    @property
    def _here(self) -> Column:
        return expr(f"{self.near}.id")

    @property
    def _departure(self) -> Column:
        return expr(f"{self.step}.src")

    @property
    def _arrives(self) -> Column:
        return expr(f"{self.step}.dst = {self.far}.id")

    @property
    def _selected(self) -> Column:
        return lit(True) if self.only is None else self.only

    def _identified(self, edges: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the edges and an identifier column that lets parallel edges be assigned to different tiles."""
        if all("id" in self.graph.edge_rows(label).columns for label, _ in self.ways):
            return edges, [f"{self.step}.id"]
        # Sort so that generated ids are stable across task retries, except for swaps between indistinguishable rows.
        sort_keys = (
            ["src", "dst", to_json(struct(*map(sql_name, edges.columns)))]
            if self.named
            else ["src", "dst"]
        )
        numbered = edges.sortWithinPartitions(*sort_keys).withColumn(
            "_serial", monotonically_increasing_id()
        )
        return numbered, [f"{self.step}._serial"]

    def _join_by_foreign_key(
        self, matches: Matches, candidates: CandidateVertices
    ) -> Matches:
        near_column, far_column = self.foreign_key()
        far_vertices = self.vertices(candidates).where(self._selected)
        far_key = expr(f"{self.far}.`{far_column}`")
        if far_column == "id":
            fk_condition = expr(f"{self.near}.`{near_column}`") == far_key
            return matches._replace(
                rows=skew_join(
                    matches.rows, far_vertices, fk_condition & self.where, self._how
                )
            )
        joined = self._fan_out(
            matches, JoinSide(far_vertices, [far_key], [f"{self.far}.id"]), self.where
        )
        unique_aliases = frozenset([self.far] if self.near in matches.unique else [])
        return Matches(joined, unique_aliases, (*matches.identity, f"{self.far}.id"))

    def _fan_out(
        self, matches: Matches, right: JoinSide, condition: Column
    ) -> DataFrame:
        """Join matches to `right` on the current vertex, using a tiled join if a hub could skew both sides."""
        if self.near in matches.unique:
            return skew_join(
                matches.rows,
                right.rows,
                (self._here == right.keys[0]) & condition,
                self._how,
            )
        return tiled_join_on(
            JoinSide(matches.rows, [self._here], matches.identity),
            right,
            condition,
            self._how,
        )

    def _join_in_place(self, matches: Matches) -> DataFrame:
        """Join matches to the bucketed tables of a local copy without shuffling the edges."""
        schema = self.edges().schema
        is_near_unique = self.near in matches.unique

        def join_adjacency(label: str, direction: Direction) -> DataFrame:
            def align_schema(edges: DataFrame) -> DataFrame:
                missing_columns = {
                    f.name: lit(None).cast(f.dataType)
                    for f in schema
                    if f.name not in edges.columns
                }
                padded = edges.withColumns({**missing_columns, "_label": lit(label)})
                return padded.select(
                    *map(sql_name, dict.fromkeys([*schema.names, *padded.columns]))
                ).alias(self.step)

            adjacency = self.graph.adjacencies[label, direction].transform(align_schema)
            if is_near_unique:
                return adjacency.follow_uncrowded(matches.rows, self._here)
            return adjacency.follow(
                JoinSide(matches.rows, [self._here], matches.identity)
            )

        with_edges = reduce(
            DataFrame.union, [join_adjacency(*key) for key in self.ways]
        )
        has_dst_hubs = any(
            self.graph.adjacencies[label, _OPPOSITE_DIRECTION[direction]].hubs
            for label, direction in self.ways
        )
        # If the destination key cannot be skewed, a plain join also avoids shuffling the bucketed vertices.
        join_fn = DataFrame.join if is_near_unique and not has_dst_hubs else skew_join
        return join_fn(with_edges, self.vertices({}), self._arrives & self.where)

    def _closing_hop(self, remaining_hops: Sequence["Hop"]) -> "Hop | None":
        """For a fan-out hop, return the first remaining hop that connects `far` to a second bound vertex, if any."""
        if self.optional or not self.fans_out():
            return None
        unbound = {hop.far for hop in remaining_hops if not hop.closes}
        for hop in remaining_hops:
            endpoints = {hop.near, hop.far} - unbound - {self.near}
            if (
                hop.closes
                and not hop.optional
                and self.far in endpoints
                and len(endpoints) == 2
            ):
                return hop
        return None

    def _join_among_common_neighbours(
        self,
        matches: Matches,
        candidate_edges: DataFrame,
        salt_columns: list[str],
        closing_hop: "Hop",
    ) -> DataFrame:
        starts_at_far = closing_hop.near == self.far
        other_id = expr(f"{closing_hop.far if starts_at_far else closing_hop.near}.id")
        neighbours = common_neighbours(
            matches.rows.select(self._here.alias("one"), other_id.alias("other")),
            candidate_edges.select(f"{self.step}.src", f"{self.step}.dst"),
            orient_edges(closing_hop.edges(), "in" if starts_at_far else "out"),
        )
        neighbours = stage(neighbours.toDF("_one", "_other", "_common"))
        with_neighbours = tiled_join_on(
            JoinSide(matches.rows, [self._here, other_id], matches.identity),
            JoinSide(neighbours, [col("_one"), col("_other")], ["_common"]),
            lit(True),
        )
        joined = tiled_join_on(
            JoinSide(with_neighbours, [col("_one"), col("_common")], matches.identity),
            JoinSide(
                candidate_edges,
                [self._departure, expr(f"{self.step}.dst")],
                salt_columns,
            ),
            self.where,
        )
        return joined.drop(*neighbours.columns)


def steps(graph: PropertyGraph, adjacency_keys: Sequence[AdjacencyKey]) -> DataFrame:
    """Union the edges of each (label, direction) pair, oriented from `src` to `dst` and tagged with `_label`."""
    return union_all(
        orient_edges(graph.edge_rows(label), direction).withColumn("_label", lit(label))
        for label, direction in adjacency_keys
    )


def find_candidate_vertices(hops: Sequence[Hop]) -> CandidateVertices:
    """Return the pattern's semi-join reduction, which is empty if no hop is selective. Reads each hop's edges once."""
    required_hops = [hop for hop in hops if not hop.optional and not hop.closes]
    candidates: dict[str, list[DataFrame]] = {}
    if any(hop.only is not None for hop in required_hops):
        for hop in reversed(required_hops):
            source_ids = hop.arrivals(hop.edges(), candidates).selectExpr(
                f"{hop.step}.src AS id"
            )
            candidates.setdefault(hop.near, []).append(stage(source_ids.distinct()))
    return candidates


def filter_by_id_sets(vertices: DataFrame, id_sets: Sequence[DataFrame]) -> DataFrame:
    """Return the vertices whose `id` appears in every DataFrame in `id_sets`."""
    return reduce(lambda acc, ids: semi_join(acc, "id", ids), id_sets, vertices)
