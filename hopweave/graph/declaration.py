"""Load property graphs from JSON declarations.

Two formats are supported. The legacy format lists `vertices` and `edges` under `graph`, each with a `tableSource` and
typed fields. The current format lists `node` and `edge`, each with a `dataSourceGroup` that maps source columns to
typed fields, and allows a label to be read from a union of sources.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from hopweave.functions.columns import sql_name
from hopweave.graph.model import PropertyGraph, derive_table
from hopweave.operators.dedup import union_all

# Maps declared type names to Spark SQL types. DECIMAL(p,s) is passed through unchanged.
SPARK_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "BYTE": "tinyint",
    "SHORT": "smallint",
    "INT": "int",
    "LONG": "bigint",
    "HUGEINT": "decimal(38,0)",
    "FLOAT": "float",
    "DOUBLE": "double",
    "DATE": "date",
    "DATETIME": "timestamp",
}


class DeclarationError(ValueError):
    """Raised when a declaration is incomplete or references an unknown table, column, label or type."""


class TableName(NamedTuple):
    """A table identifier and the first column of its declared key, which a source may use to partition reads."""

    catalog: str | None
    schema: str | None
    table: str
    key: str | None = None


TableResolver = Callable[[TableName], DataFrame]


class _Field(NamedTuple):
    column: str
    name: str
    data_type: str


@dataclass
class _Binding:
    """A source table and its fields, grouped by role: `id`, `src`, `dst` or `attributes`."""

    table: TableName
    fields: dict[str, list[_Field]]

    def key(self, role: str) -> list[str]:
        return [
            f"_{role}{position}" for position in range(len(self.fields.get(role, [])))
        ]

    def columns(self, role: str) -> list[str]:
        return [spec.column for spec in self.fields.get(role, [])]

    def rows(self, resolve: TableResolver) -> Callable[[], DataFrame]:
        def load_table() -> DataFrame:
            try:
                key_candidates = [*self.columns("id"), *self.columns("src"), None]
                return resolve(self.table._replace(key=key_candidates[0]))
            except (KeyError, AnalysisException) as error:
                raise DeclarationError(f"unknown table {self.table.table}") from error

        return derive_table(load_table, self._typed)

    def _typed(self, df: DataFrame) -> DataFrame:
        source_columns = {name.lower() for name in df.columns}
        select_exprs = []
        for role, fields in self.fields.items():
            names = (
                [spec.name for spec in fields]
                if role == "attributes"
                else self.key(role)
            )
            for spec, name in zip(fields, names):
                if spec.column.lower() not in source_columns:
                    raise DeclarationError(
                        f"table {self.table.table} has no column {spec.column}"
                    )
                select_exprs.append(
                    f"try_cast({sql_name(spec.column)} AS {spec.data_type}) AS {sql_name(name)}"
                )
        return df.selectExpr(*select_exprs)


@dataclass
class _Label:
    """A vertex label, or an edge label if `ends` holds its source and target vertex labels."""

    name: str
    bindings: list[_Binding]
    ends: list[str] = field(default_factory=list)


def load_graph(
    declaration: Mapping[str, Any], resolve: TableResolver, validate: bool = True
) -> PropertyGraph:
    """Build a property graph from a parsed JSON declaration, looking up its tables with `resolve`.

    Unknown tables and columns raise an error immediately if `validate` is true, or otherwise when first queried.
    """
    try:
        labels = list(
            _parse_legacy_format(declaration["graph"])
            if "graph" in declaration
            else _parse_current_format(declaration)
        )
    except KeyError as error:
        raise DeclarationError(f"the declaration lacks {error}") from error
    vertices = _index_by_name([label for label in labels if not label.ends])
    edges = _index_by_name([label for label in labels if label.ends])

    graph = PropertyGraph()
    for label in vertices.values():
        sources = [
            (binding.rows(resolve), binding.key("id")) for binding in label.bindings
        ]
        if len(sources) == 1:
            graph.add_vertices(label.name, *sources[0])
        else:
            graph.add_union_vertices(label.name, sources)
    for label in edges.values():
        _add_edge_label(graph, label, vertices, resolve)
    if validate:
        for bound_label in (*graph.vertex_labels.values(), *graph.edge_labels.values()):
            bound_label.rows()
    return graph


def _index_by_name(labels: list[_Label]) -> dict[str, _Label]:
    labels_by_name = {}
    for label in labels:
        if labels_by_name.setdefault(label.name, label) is not label:
            raise DeclarationError(f"label {label.name} is declared twice")
    return labels_by_name


def _add_edge_label(
    graph: PropertyGraph,
    label: _Label,
    vertices: dict[str, _Label],
    resolve: TableResolver,
) -> None:
    binding = label.bindings[0]
    source, target = label.ends
    for role, endpoint in (("src", source), ("dst", target)):
        if endpoint not in vertices:
            raise DeclarationError(
                f"edge label {label.name} names the unknown vertex label {endpoint}"
            )
        if len(binding.key(role)) != len(vertices[endpoint].bindings[0].key("id")):
            raise DeclarationError(
                f"edge label {label.name} doesn't give the whole key of {endpoint}"
            )

    fk_column = f"_{label.name}"
    if _holds_foreign_key(vertices[source], label, "src", "dst"):
        vertices[source].bindings[0].fields["attributes"].append(
            binding.fields["dst"][0]._replace(name=fk_column)
        )
        graph.add_foreign_key(label.name, (source, fk_column), (target, "id"))
    elif _holds_foreign_key(vertices[target], label, "dst", "src"):
        vertices[target].bindings[0].fields["attributes"].append(
            binding.fields["src"][0]._replace(name=fk_column)
        )
        graph.add_foreign_key(label.name, (source, "id"), (target, fk_column))
    else:
        loaders = [edge_binding.rows(resolve) for edge_binding in label.bindings]
        graph.add_edges(
            label.name,
            lambda: union_all(loader() for loader in loaders),
            (source, binding.key("src")),
            (target, binding.key("dst")),
            binding.key("id"),
        )


def _holds_foreign_key(
    vertex: _Label, edge: _Label, vertex_role: str, referenced_role: str
) -> bool:
    """Return whether the edge is fully defined by a single foreign key column in the vertex table."""
    if len(vertex.bindings) > 1 or len(edge.bindings) > 1:
        return False
    vertex_binding = vertex.bindings[0]
    edge_binding = edge.bindings[0]
    return (
        edge_binding.table == vertex_binding.table
        and edge_binding.columns(vertex_role) == vertex_binding.columns("id")
        and edge_binding.columns("id") in ([], vertex_binding.columns("id"))
        and len(edge_binding.columns(referenced_role)) == 1
        and not edge_binding.columns("attributes")
    )


def _to_spark_type(type_name: str) -> str:
    if re.fullmatch(r"DECIMAL\(\d+, ?\d+\)", type_name.upper()):
        return type_name
    if type_name.upper() not in SPARK_TYPES:
        raise DeclarationError(f"unknown type {type_name}")
    return SPARK_TYPES[type_name.upper()]


def _parse_table_name(source: Mapping[str, Any]) -> TableName:
    return TableName(source.get("catalog"), source.get("schema"), source["table"])


def _parse_legacy_format(graph: Mapping[str, Any]) -> Iterator[_Label]:
    def parse_bindings(
        entry: Mapping[str, Any], **keys: Mapping[str, Any]
    ) -> list[_Binding]:
        key_specs = {role: key["fields"] for role, key in keys.items() if key}
        fields = {
            role: [
                _Field(
                    spec["field"],
                    spec.get("alias", spec["field"]),
                    _to_spark_type(spec["type"]),
                )
                for spec in specs
            ]
            for role, specs in {
                **key_specs,
                "attributes": entry.get("attributes", []),
            }.items()
        }
        return [_Binding(_parse_table_name(entry["tableSource"]), fields)]

    for vertex in graph["vertices"]:
        yield _Label(
            vertex["label"],
            parse_bindings(vertex["oneToOne"], id=vertex["oneToOne"]["id"]),
        )
    for edge in graph.get("edges", []):
        bindings = parse_bindings(
            edge, id=edge.get("id"), src=edge["fromId"], dst=edge["toId"]
        )
        yield _Label(edge["label"], bindings, [edge["fromVertex"], edge["toVertex"]])


def _parse_current_format(declaration: Mapping[str, Any]) -> Iterator[_Label]:
    local_tables = {
        table["name"]: table["dataSourceGroup"]
        for table in declaration.get("localTable", [])
    }

    def parse_column_map(source: Mapping[str, Any]) -> dict[str, str]:
        return {
            spec["targetFieldName"]: spec["sourceFieldName"]
            for spec in source.get("mappedField", [])
        }

    def parse_sources(
        group: Mapping[str, Any],
    ) -> list[tuple[TableName, dict[str, str]]]:
        if "unionDataSource" in group:
            return [
                (_parse_table_name(source), parse_column_map(source))
                for source in group["unionDataSource"]["input"]
            ]
        if "externalDataSource" in group:
            return [
                (
                    _parse_table_name(group["externalDataSource"]),
                    parse_column_map(group["externalDataSource"]),
                )
            ]
        # A label declared on a local copy reads from that copy's upstream source table.
        local = group["localDataSource"]
        return [
            (
                table,
                {
                    **columns,
                    **{
                        name: columns.get(local_col, local_col)
                        for name, local_col in parse_column_map(local).items()
                    },
                },
            )
            for table, columns in parse_sources(local_tables[local["localTableName"]])
        ]

    def parse_bindings(entry: Mapping[str, Any], **keys: list) -> list[_Binding]:
        specs_by_role = {**keys, "attributes": entry.get("attribute", [])}

        def parse_fields(specs: list, columns: dict[str, str]) -> list[_Field]:
            return [
                _Field(
                    columns.get(spec["name"], spec["name"]),
                    spec["name"],
                    _to_spark_type(spec["type"]),
                )
                for spec in specs
            ]

        return [
            _Binding(
                table,
                {
                    role: parse_fields(specs, columns)
                    for role, specs in specs_by_role.items()
                },
            )
            for table, columns in parse_sources(entry["dataSourceGroup"])
        ]

    for node in declaration["node"]:
        yield _Label(node["label"], parse_bindings(node, id=node["id"]))
    for edge in declaration.get("edge", []):
        bindings = parse_bindings(
            edge, id=edge.get("id", []), src=edge["fromKey"], dst=edge["toKey"]
        )
        yield _Label(
            edge["label"], bindings, [edge["fromNodeLabel"], edge["toNodeLabel"]]
        )
