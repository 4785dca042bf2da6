"""Graph pattern matching, implemented as chains of joins."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, struct

from hopweave.functions.columns import (
    ColumnOrName,
    as_column,
    sql_name,
    sql_string_literal,
)
from hopweave.functions.elements import element_id_sql, split_element_id
from hopweave.graph.hops import (
    Hop,
    Matches,
    AdjacencyKey,
    filter_by_id_sets,
    steps,
    find_candidate_vertices,
)
from hopweave.graph.model import Direction, PropertyGraph, filter_by_key
from hopweave.operators.joins import semi_join, skew_join

Labels = str | Sequence[str]
Refinement = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Match:
    """A graph pattern query, built hop by hop from its start vertices, that produces one row per match.

    Every element has an alias, and its columns are referenced as `alias.column`:

        Match.start(graph, "Person", "p").where("p.age > 30").out("knows", "friend").select("friend.name")

    Matches have bag semantics: parallel edges produce duplicate rows. `rows` is a regular DataFrame, so use it for
    grouping, sorting and other operations. `labels` maps each vertex alias to its label, beginning with the alias of
    `starts`, and `at` is the current vertex alias. `parts` holds the hops and conditions in the order they were added.
    """

    graph: PropertyGraph
    starts: DataFrame
    labels: Mapping[str, str]
    at: str
    parts: tuple[Hop | Refinement, ...] = ()

    @classmethod
    def start(
        cls,
        graph: PropertyGraph,
        label: str,
        alias: str,
        among: DataFrame | None = None,
    ) -> "Match":
        """Start from every vertex of a label, or only those whose key appears in the `id` column of `among`."""
        vertices = graph.vertices(label)
        if among is not None:
            vertices = semi_join(vertices, "id", among.select("id").distinct())
        return cls(graph, vertices, {alias: label}, alias)

    @classmethod
    def start_at(cls, graph: PropertyGraph, element_id: str, alias: str) -> "Match":
        """Start from the vertex with the given element id, such as 'User[100]'."""
        label, key = split_element_id(element_id)
        return cls(
            graph, filter_by_key(graph.vertices(label), key), {alias: label}, alias
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The matches as a DataFrame, with each element's columns qualified by its alias."""
        hops = [part for part in self.parts if isinstance(part, Hop)]
        candidates = find_candidate_vertices(hops)
        start_alias = next(iter(self.labels))
        start_vertices = filter_by_id_sets(self.starts, candidates.get(start_alias, ()))
        matches = Matches(
            start_vertices.alias(start_alias),
            frozenset([start_alias]),
            (f"{start_alias}.id",),
        )
        for part in self.parts:
            if isinstance(part, Hop):
                matches = part.join(matches, candidates, hops[hops.index(part) + 1 :])
            else:
                matches = matches._replace(rows=part(matches.rows))
        return matches.rows

    def out(self, labels: Labels, alias: str, **options) -> "Match":
        """Follow outgoing edges; see `hop`."""
        return self.hop(labels, "out", alias, **options)

    def into(self, labels: Labels, alias: str, **options) -> "Match":
        """Follow incoming edges back to their source; see `hop`."""
        return self.hop(labels, "in", alias, **options)

    def both(self, labels: Labels, alias: str, **options) -> "Match":
        """Follow edges in both directions; see `hop`."""
        return self.hop(labels, "both", alias, **options)

    def hop(
        self,
        labels: Labels,
        direction: Direction,
        alias: str,
        edge: str | None = None,
        where: ColumnOrName = "true",
        only: ColumnOrName | None = None,
        optional: bool = False,
    ) -> "Match":
        """Traverse edges with the given labels and bind the destination vertex to `alias`.

        `edge` aliases the edge and keeps its columns. `where` may reference the new elements and all earlier ones. An
        `optional` hop is a left join: matches with no such neighbour are kept, with nulls in its columns.

        `only` is a selective predicate that references just the new vertex and edge. It gives the same result as
        `where`, but first prunes the whole pattern with a semi-join reduction, at the cost of one extra pass.

        If `alias` is already bound, the hop must end at that same vertex, which closes a cycle. Paths that do not
        close the cycle are never enumerated.
        """
        far_label, adjacency_keys = self._ways(labels, direction)
        if self.labels.get(alias, far_label) != far_label:
            raise ValueError(
                f"{alias} is a {self.labels[alias]}, but {labels} leads to a {far_label}"
            )
        hop = Hop(
            self.graph,
            adjacency_keys,
            near=self.at,
            far=alias,
            far_label=far_label,
            step=edge or f"_step{len(self.parts)}",
            named=edge is not None,
            where=as_column(where),
            only=None if only is None else as_column(only),
            optional=optional,
            closes=alias in self.labels,
        )
        return replace(
            self._then(hop), labels={**self.labels, alias: far_label}, at=alias
        )

    def back(self, alias: str) -> "Match":
        """Continue from an earlier vertex, to add another branch to the pattern."""
        if alias not in self.labels:
            raise ValueError(f"{alias} is not a vertex of this pattern")
        return replace(self, at=alias)

    def where(self, condition: ColumnOrName) -> "Match":
        """Filter the matches by a condition on any of their elements."""
        return self._then(lambda df: df.where(condition))

    def having(
        self, labels: Labels, direction: Direction, where: ColumnOrName = "true"
    ) -> "Match":
        """Keep matches whose current vertex has a qualifying neighbour; `where` may reference `edge` and `other`."""
        return self._filter_by_neighbours(labels, direction, where, "left_semi")

    def lacking(
        self, labels: Labels, direction: Direction, where: ColumnOrName = "true"
    ) -> "Match":
        """Keep matches whose current vertex has no qualifying neighbour; `where` may reference `edge` and `other`."""
        return self._filter_by_neighbours(labels, direction, where, "left_anti")

    def degree(
        self,
        labels: Labels,
        direction: Direction,
        name: str,
        where: ColumnOrName = "true",
    ) -> "Match":
        """Add a column `name` with the current vertex's count of qualifying edges, or 0 if it has none."""
        counts = (
            self._neighbours(labels, direction, where)
            .groupBy("_near")
            .agg(count("*").alias(name))
        )

        def with_degree(df: DataFrame) -> DataFrame:
            joined = skew_join(df, counts, expr(f"{self.at}.id = _near"), "left")
            return joined.drop("_near").withColumn(name, expr(f"coalesce({name}, 0)"))

        return self._then(with_degree)

    def select(
        self, *columns: ColumnOrName, **named_columns: ColumnOrName
    ) -> DataFrame:
        """Select columns from the matches; keyword argument names become column aliases."""
        return self.rows.select(
            *map(as_column, columns),
            *[as_column(c).alias(name) for name, c in named_columns.items()],
        )

    def element_id(self, alias: str) -> Column:
        """Return the element id of a vertex, or of an edge that has a key."""
        key_type = self.rows.select(f"{alias}.id").schema[0].dataType
        label_sql = (
            sql_string_literal(self.labels[alias])
            if alias in self.labels
            else f"{alias}._label"
        )
        return expr(element_id_sql(label_sql, f"{alias}.id", key_type))

    def element(self, alias: str, key: str = "id") -> Column:
        """Return a vertex or edge as a struct of its columns, with the `id` field renamed to `key`."""
        names = [
            name
            for name in self.rows.select(f"{alias}.*").columns
            if not name.startswith("_")
        ]
        return struct(
            *[
                col(f"{alias}.{sql_name(name)}").alias(key if name == "id" else name)
                for name in names
            ]
        )

    def path(self, *aliases: str) -> Column:
        """Return an array of the element ids for the given aliases."""
        return array(*[self.element_id(alias) for alias in aliases])

    def _then(self, part: Hop | Refinement) -> "Match":
        return replace(self, parts=(*self.parts, part))

    def _ways(
        self, labels: Labels, direction: Direction
    ) -> tuple[str, list[AdjacencyKey]]:
        """Return the destination label and the (edge label, direction) pairs traversable from the current vertex."""
        near_label = self.labels[self.at]
        adjacency_keys, far_labels = [], set()
        for label in [labels] if isinstance(labels, str) else labels:
            edge = self.graph.edge_labels[label]
            for edge_direction, from_label, to_label in (
                ("out", edge.source, edge.target),
                ("in", edge.target, edge.source),
            ):
                if direction in (edge_direction, "both") and from_label == near_label:
                    adjacency_keys.append((label, edge_direction))
                    far_labels.add(to_label)
        if len(far_labels) != 1:
            raise ValueError(
                f"{labels} followed '{direction}' from {near_label} must lead to one vertex label, not "
                f"{sorted(far_labels)}; match on graph.unlabelled() to cross labels"
            )
        return far_labels.pop(), adjacency_keys

    def _neighbours(
        self, labels: Labels, direction: Direction, where: ColumnOrName
    ) -> DataFrame:
        far_label, adjacency_keys = self._ways(labels, direction)
        far_vertices = self.graph.vertices(far_label).alias("other")
        edges = skew_join(
            steps(self.graph, adjacency_keys).alias("edge"),
            far_vertices,
            expr("edge.dst = other.id"),
        )
        return edges.where(where).selectExpr("edge.src AS _near")

    def _filter_by_neighbours(
        self, labels: Labels, direction: Direction, where: ColumnOrName, how: str
    ) -> "Match":
        source_ids = self._neighbours(labels, direction, where).distinct()
        return self._then(
            lambda df: skew_join(df, source_ids, expr(f"{self.at}.id = _near"), how)
        )
