"""A property graph backed by existing vertex and edge tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType, TimestampType

from hopweave.functions.columns import sql_name, sql_string_literal
from hopweave.functions.elements import element_id_sql, split_element_id, value_text_sql
from hopweave.graph.adjacency import Adjacency
from hopweave.operators.dedup import union_all
from hopweave.operators.joins import semi_join, skew_join

# A callable is re-evaluated for every query, so the graph always reads the table's current rows.
Table = DataFrame | Callable[[], DataFrame]
Key = str | Sequence[str]
Direction = Literal["out", "in", "both"]

ANY_VERTEX = "Vertex"
ANY_EDGE = "Edge"


@dataclass(frozen=True)
class VertexLabel:
    """A vertex table. `rows` returns `id` and the attributes; underscore-prefixed columns are not properties."""

    rows: Callable[[], DataFrame]


@dataclass(frozen=True)
class EdgeLabel:
    """An edge table. `rows` returns `src`, `dst`, the attributes, and `id` if the edges have a key.

    For foreign key edges, `join_columns` holds the join keys of the source and target vertex tables.
    """

    source: str
    target: str
    rows: Callable[[], DataFrame]
    join_columns: tuple[str, str] | None = None


class PropertyGraph:
    """Vertex and edge labels, each bound to a table. Nothing is copied or computed until a query runs.

    Edges form a multiset: duplicate rows are parallel edges. Edges with a null or unknown endpoint are ignored.
    A local copy also has `adjacencies`: per edge label and direction, edges that can be joined without reshuffling.
    """

    def __init__(self) -> None:
        self.vertex_labels: dict[str, VertexLabel] = {}
        self.edge_labels: dict[str, EdgeLabel] = {}
        self.adjacencies: dict[tuple[str, Direction], Adjacency] = {}

    def add_vertices(self, label: str, table: Table, key: Key) -> "PropertyGraph":
        """Add a vertex per row with a non-null key, using the other columns as attributes. Keys must be unique."""
        self.vertex_labels[label] = VertexLabel(_vertex_rows(table, key))
        return self

    def add_union_vertices(
        self, label: str, sources: Sequence[tuple[Table, Key]]
    ) -> "PropertyGraph":
        """Add a vertex per distinct key across the (table, key) sources, taking the maximum of each attribute."""

        def build_rows() -> DataFrame:
            combined = union_all(_vertex_rows(table, key)() for table, key in sources)
            attributes = [
                F.max(name).alias(name) for name in combined.columns if name != "id"
            ]
            return (
                combined.groupBy("id").agg(*attributes)
                if attributes
                else combined.distinct()
            )

        self.vertex_labels[label] = VertexLabel(build_rows)
        return self

    def add_edges(
        self,
        label: str,
        table: Table,
        source: tuple[str, Key],
        target: tuple[str, Key],
        key: Key | None = None,
    ) -> "PropertyGraph":
        """Add an edge per row. `source` and `target` each give a vertex label and the columns that reference it."""
        keys_by_alias = {
            "src": source[1],
            "dst": target[1],
            **({"id": key} if key else {}),
        }
        build_rows = derive_table(table, lambda df: _project(df, **keys_by_alias))
        return self._add_edge_label(label, EdgeLabel(source[0], target[0], build_rows))

    def add_foreign_key(
        self, label: str, source: tuple[str, str], target: tuple[str, str]
    ) -> "PropertyGraph":
        """Add an edge wherever an attribute of one vertex equals the `id` of another; a hop costs a single join.

        `source` and `target` give the vertex label and its column, such as ("VPC", "id"), ("Subnet", "vpc_id").
        """
        if "id" not in (source[1], target[1]):
            raise ValueError(f"one end of {label} must be a vertex id")

        def build_rows() -> DataFrame:
            if source[1] == "id":
                return self.vertices(target[0]).selectExpr(
                    f"`{target[1]}` AS src", "id AS dst", "id"
                )
            return self.vertices(source[0]).selectExpr(
                "id AS src", f"`{source[1]}` AS dst", "id"
            )

        return self._add_edge_label(
            label, EdgeLabel(source[0], target[0], build_rows, (source[1], target[1]))
        )

    def vertices(self, label: str) -> DataFrame:
        """Return the `id` and attributes of a label's vertices."""
        return self.vertex_labels[label].rows()

    def edge_rows(self, label: str) -> DataFrame:
        """Like `edges`, but skip endpoint validation, which is cheaper when a later join validates them anyway."""
        return self.edge_labels[label].rows()

    def edges(self, label: str) -> DataFrame:
        """Return `src`, `dst` and the attributes of a label's edges whose endpoints both exist."""
        edge = self.edge_labels[label]
        endpoints = {"src": edge.source, "dst": edge.target}
        if edge.join_columns:
            # The vertex whose row holds the foreign key exists by definition.
            del endpoints["dst" if edge.join_columns[0] == "id" else "src"]
        df = edge.rows()
        for endpoint, vertex_label in endpoints.items():
            df = semi_join(df, endpoint, self.vertices(vertex_label), "id")
        return df

    def all_vertices(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Union the vertices of `labels` (default: all) as `element_id`, `label` and a `properties` map."""
        return union_all(
            _to_generic_vertices(label, self.vertices(label))
            for label in labels or self.vertex_labels
        )

    def all_edges(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Union the edges of `labels` (default: all) as `label`, `element_id`, `from_id`, `to_id` and `properties`."""
        return union_all(
            self._edge_layout(label, self.edges(label))
            for label in labels or self.edge_labels
        )

    def all_edge_rows(self) -> DataFrame:
        """Like `all_edges`, but include rows with null or unknown endpoints."""
        return union_all(
            self._edge_layout(label, edge.rows())
            for label, edge in self.edge_labels.items()
        )

    def vertex(self, element_id: str) -> DataFrame:
        """Look up a vertex by element id, such as 'User[100]'. A simple key is pushed down to the table scan."""
        label, key = split_element_id(element_id)
        return _to_generic_vertices(label, filter_by_key(self.vertices(label), key))

    def vertices_by_id(self, element_ids: DataFrame) -> DataFrame:
        """Look up the vertices listed in the `element_id` column of a DataFrame of any size."""
        return semi_join(
            self.all_vertices(),
            "element_id",
            element_ids.select("element_id").distinct(),
        )

    def element_counts(self) -> DataFrame:
        """Return `label`, `kind` ('vertex' or 'edge') and the `elements` count per label, including empty labels."""

        def count(label: str, kind: str, df: DataFrame) -> DataFrame:
            return df.selectExpr(
                f"{sql_string_literal(label)} AS label",
                f"'{kind}' AS kind",
                "count(*) AS elements",
            )

        vertex_counts = [
            count(label, "vertex", self.vertices(label)) for label in self.vertex_labels
        ]
        return union_all(
            vertex_counts
            + [count(label, "edge", self.edges(label)) for label in self.edge_labels]
        )

    def unlabelled(self, edge_labels: Iterable[str] | None = None) -> "PropertyGraph":
        """Return a view of the graph with only the labels ANY_VERTEX and ANY_EDGE, keyed by element id.

        Used for patterns and paths that span labels. The original label and properties become attributes.
        """
        merged = PropertyGraph().add_vertices(
            ANY_VERTEX, self.all_vertices, "element_id"
        )
        labels = list(edge_labels or self.edge_labels)
        endpoints = (ANY_VERTEX, "from_id"), (ANY_VERTEX, "to_id")
        return merged.add_edges(
            ANY_EDGE, lambda: self.all_edges(labels), *endpoints, key="element_id"
        )

    def links(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Return an edge list for path operators that span labels: `src` and `dst` as element ids, and `label`."""
        return self.all_edges(labels).selectExpr(
            "from_id AS src", "to_id AS dst", "label"
        )

    def _add_edge_label(self, label: str, edge: EdgeLabel) -> "PropertyGraph":
        for vertex_label in (edge.source, edge.target):
            if vertex_label not in self.vertex_labels:
                raise ValueError(
                    f"edge label {label} names the unknown vertex label {vertex_label}"
                )
        self.edge_labels[label] = edge
        return self

    def _edge_layout(self, label: str, df: DataFrame) -> DataFrame:
        edge = self.edge_labels[label]
        types = {field.name: field.dataType for field in df.schema}
        return df.selectExpr(
            f"{sql_string_literal(label)} AS label",
            f"{element_id_sql(sql_string_literal(label), 'id', types['id']) if 'id' in types else 'string(NULL)'} AS element_id",
            f"{element_id_sql(sql_string_literal(edge.source), 'src', types['src'])} AS from_id",
            f"{element_id_sql(sql_string_literal(edge.target), 'dst', types['dst'])} AS to_id",
            f"{_properties_sql(df, hidden=('src', 'dst'))} AS properties",
        )


def orient_edges(edges: DataFrame, direction: Direction) -> DataFrame:
    """Orient edges so that `src` to `dst` follows the traversal direction; 'both' returns each self-loop twice."""
    if direction == "out":
        return edges
    if direction == "in":
        return edges.withColumns({"src": col("dst"), "dst": col("src")})
    attributes = [
        sql_name(name) for name in edges.columns if name not in ("src", "dst")
    ]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))", *attributes
    )


def remap_endpoints(
    edges: DataFrame, mapping: DataFrame, endpoints: Sequence[str] = ("src", "dst")
) -> DataFrame:
    """Replace endpoints using `mapping`, a DataFrame of (old, new) values. Drop edges with an unmapped endpoint."""
    for endpoint in endpoints:
        joined = skew_join(
            edges, mapping.toDF("_old", "_new"), col(endpoint) == col("_old")
        )
        edges = joined.withColumn(endpoint, col("_new")).drop("_old", "_new")
    return edges


def derive_table(
    table: Table, transform: Callable[[DataFrame], DataFrame]
) -> Callable[[], DataFrame]:
    """Lazily apply `transform` to a table. The plan is rebuilt only when the source returns a new DataFrame."""
    cached_transform = lru_cache(maxsize=1)(transform)
    return lambda: cached_transform(table if isinstance(table, DataFrame) else table())


def filter_by_key(vertices: DataFrame, key: str) -> DataFrame:
    """Return the vertices whose key, formatted as a string, exactly matches `key`."""
    key_type = vertices.schema["id"].dataType
    if not isinstance(key_type, StructType | TimestampType):
        vertices = vertices.where(col("id") == lit(key).try_cast(key_type))
    return vertices.where(expr(value_text_sql("id", key_type)) == key)


def _vertex_rows(table: Table, key: Key) -> Callable[[], DataFrame]:
    return derive_table(table, lambda df: _project(df, id=key).where("id IS NOT NULL"))


def _project(df: DataFrame, **keys_by_alias: Key) -> DataFrame:
    """Select each key under its alias and keep the remaining columns as attributes."""
    keys = {
        alias: [key] if isinstance(key, str) else key
        for alias, key in keys_by_alias.items()
    }
    reserved_names = {*keys, *(name for key in keys.values() for name in key)}
    attributes = [sql_name(name) for name in df.columns if name not in reserved_names]
    return df.selectExpr(
        *[f"{_key_sql(key)} AS {alias}" for alias, key in keys.items()], *attributes
    )


def _key_sql(key: Sequence[str]) -> str:
    """Build SQL for a key: its single column, or a struct of `part1`, `part2`, ... that is null if any part is."""
    parts = [sql_name(name) for name in key]
    if len(parts) == 1:
        return parts[0]
    all_not_null = " AND ".join(f"{part} IS NOT NULL" for part in parts)
    fields = ", ".join(
        f"{part} AS part{position}" for position, part in enumerate(parts, 1)
    )
    return f"if({all_not_null}, struct({fields}), NULL)"


def _properties_sql(df: DataFrame, hidden: Sequence[str] = ()) -> str:
    entries = [
        f"{sql_string_literal(field.name)}, {value_text_sql(sql_name(field.name), field.dataType)}"
        for field in df.schema
        if not field.name.startswith("_") and field.name not in hidden
    ]
    return f"cast(map({', '.join(entries)}) AS map<string, string>)"


def _to_generic_vertices(label: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        f"{element_id_sql(sql_string_literal(label), 'id', df.schema['id'].dataType)} AS element_id",
        f"{sql_string_literal(label)} AS label",
        f"{_properties_sql(df)} AS properties",
    )
