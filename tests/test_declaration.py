import json

import pytest

from hopweave import Match, load_graph
from hopweave.graph.declaration import DeclarationError
from tests.helpers import rows, values

LEGACY_DECLARATION = """{"graph": {
  "vertices": [
    {"label": "Person", "oneToOne": {
      "tableSource": {"table": "people"},
      "id": {"fields": [{"field": "no", "alias": "key", "type": "Long"}]},
      "attributes": [{"field": "years", "alias": "age", "type": "Int"}]}}],
  "edges": [
    {"label": "pays", "fromVertex": "Person", "toVertex": "Person", "tableSource": {"table": "payments"},
     "fromId": {"fields": [{"field": "payer", "type": "Long"}]},
     "toId": {"fields": [{"field": "payee", "type": "Long"}]},
     "attributes": [{"field": "sum", "alias": "amount", "type": "DECIMAL(5,2)"}]},
    {"label": "reports_to", "fromVertex": "Person", "toVertex": "Person", "tableSource": {"table": "people"},
     "fromId": {"fields": [{"field": "no", "type": "Long"}]},
     "toId": {"fields": [{"field": "boss", "type": "Long"}]}}]}}"""

CURRENT_DECLARATION = """{
  "node": [
    {"label": "Person", "id": [{"name": "key", "type": "LONG"}], "attribute": [{"name": "age", "type": "INT"}],
     "dataSourceGroup": {"externalDataSource": {"table": "people", "mappedField": [
       {"sourceFieldName": "no", "targetFieldName": "key"}, {"sourceFieldName": "years", "targetFieldName": "age"}]}}}],
  "edge": [
    {"label": "pays", "fromNodeLabel": "Person", "toNodeLabel": "Person",
     "fromKey": [{"name": "payer", "type": "LONG"}], "toKey": [{"name": "payee", "type": "LONG"}],
     "attribute": [{"name": "amount", "type": "DECIMAL(5,2)"}],
     "dataSourceGroup": {"localDataSource": {"localTableName": "copy", "mappedField": [
       {"sourceFieldName": "copied_sum", "targetFieldName": "amount"}]}}},
    {"label": "reports_to", "fromNodeLabel": "Person", "toNodeLabel": "Person",
     "fromKey": [{"name": "no", "type": "LONG"}], "toKey": [{"name": "boss", "type": "LONG"}],
     "dataSourceGroup": {"externalDataSource": {"table": "people"}}}],
  "localTable": [
    {"name": "copy", "dataSourceGroup": {"externalDataSource": {"table": "payments", "mappedField": [
      {"sourceFieldName": "sum", "targetFieldName": "copied_sum"}]}}}]}"""

UNION = """{"node": [{"label": "Party", "id": [{"name": "key", "type": "HUGEINT"}], "dataSourceGroup": {
  "unionDataSource": {"dedupKey": ["key"], "input": [
    {"table": "payments", "mappedField": [{"sourceFieldName": "payer", "targetFieldName": "key"}]},
    {"table": "payments", "mappedField": [{"sourceFieldName": "payee", "targetFieldName": "key"}]}]}}}]}"""


@pytest.fixture(scope="module")
def load(frame):
    tables = {
        "people": frame(
            "no string, years string, boss int", [("1", "30", None), ("2", "n/a", 1)]
        ),
        "payments": frame(
            "payer int, payee int, sum double",
            [(1, 2, 9.5), (1, 3, 1.0), (None, 2, 1.0)],
        ),
    }
    return lambda declaration: load_graph(
        json.loads(declaration), lambda name: tables[name.table]
    )


@pytest.mark.parametrize(
    "declaration", [LEGACY_DECLARATION, CURRENT_DECLARATION], ids=["older", "newer"]
)
def test_legacy_and_current_formats_load_same_graph(load, declaration):
    graph = load(declaration)
    assert rows(graph.all_vertices(), "element_id", "properties") == [
        ("Person[1]", {"id": "1", "age": "30"}),
        ("Person[2]", {"id": "2", "age": None}),
    ]
    assert rows(
        graph.all_edges(), "label", "from_id", "to_id", "properties.amount"
    ) == [
        ("pays", "Person[1]", "Person[2]", "9.50"),
        ("reports_to", "Person[2]", "Person[1]", None),
    ]
    assert graph.edge_labels["reports_to"].join_columns is not None
    assert rows(
        Match.start(graph, "Person", "p").out("reports_to", "boss").select("boss.age")
    ) == [(30,)]


def test_union_source_builds_one_label_from_multiple_columns(load):
    assert values(load(UNION).vertices("Party"), "id") == [1, 2, 3]


@pytest.mark.parametrize(
    "declaration", [LEGACY_DECLARATION, CURRENT_DECLARATION], ids=["older", "newer"]
)
@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ('"payments"', '"invoices"', "unknown table invoices"),
        ('"years"', '"months"', "no column months"),
        ('"label": "Person"', '"label": "Human"', "unknown vertex label Person"),
        ("DECIMAL(5,2)", "MONEY", "unknown type MONEY"),
        ('"reports_to"', '"pays"', "declared twice"),
        ('"label": "pays"', '"name": "pays"', "lacks 'label'"),
    ],
)
def test_rejects_invalid_declarations(load, declaration, right, wrong, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        load(declaration.replace(right, wrong))
