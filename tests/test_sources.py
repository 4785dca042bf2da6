import os
from decimal import Decimal

import pytest

from hopweave import Match
from hopweave.graph.declaration import DeclarationError, TableName
from hopweave.sinks.catalog import create_scratch_namespace
from hopweave.sources import external, files
from hopweave.sources.csv_exports import (
    CsvExport,
    CsvLayout,
    read_export_lines,
    with_reject_reason,
)
from hopweave.sources.external import connect_graph, reader_settings
from hopweave.sources.json_lists import read_json_records
from tests.helpers import plan, rows, utc, values

LAYOUT = CsvLayout("id uint64, note, seen timestamp, price decimal(12,2), open boolean")
LINES_SCHEMA = (
    "line_id bigint, folder string, table_name string, line_no int, line_text string"
)


def test_csv_export_parses_valid_lines_and_rejects_malformed_lines(frame):
    # Synthetic lines, some deliberately malformed, mapped to their expected reject reason.
    expected_reasons = {
        "1,old,,,": None,
        '1,"a, ""quoted"" \\ note",2025-01-02 03:04:05,1.50,TRUE': None,
        '18446744073709551615, 007 ,"",,false': None,
        "18446744073709551616,,,,": "unreadable_field",
        "2,,2025-02-30 00:00:00,,": "unreadable_field",
        "3,,2025-01-02,,": "unreadable_field",
        "4,,,n/a,": "unreadable_field",
        "5,,,,yes": "unreadable_field",
        ",no key,,,": "empty_key",
        "6,short": "field_count",
        "7,,,,,long": "field_count",
        "": "field_count",
        None: "null_line",
    }
    lines_df = frame(
        LINES_SCHEMA,
        [
            (line_no, "f", "t", line_no, line)
            for line_no, line in enumerate(expected_reasons, 2)
        ],
    )
    assert (
        dict(
            rows(
                with_reject_reason(lines_df, {("f", "t"): LAYOUT}),
                "line_text",
                "reason",
            )
        )
        == expected_reasons
    )
    assert set(
        values(with_reject_reason(lines_df, {("f", "other"): LAYOUT}), "reason")
    ) == {"undeclared_table"}
    assert rows(CsvExport(lines_df, "f", {"t": LAYOUT}).table("t")) == [
        (
            Decimal(1),
            'a, "quoted" \\ note',
            utc("2025-01-02 03:04:05"),
            Decimal("1.50"),
            True,
        ),
        (Decimal(2**64 - 1), " 007 ", None, None, False),
    ]


def test_csv_export_pushes_down_filters_and_prunes_columns(spark, data_dir):
    roles_df = CsvExport.read(
        spark, data_dir, "cloud", {"Roles": CsvLayout("role_id bigint, name")}
    ).table("Roles")
    assert "EqualTo(folder,cloud)" in plan(roles_df)
    assert "EqualTo(table_name,Roles)" in plan(roles_df)
    assert "file_name" not in plan(roles_df)


def test_read_export_lines_preserves_order_across_splits(
    spark, tmp_path, configure, many_tasks
):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    first_file_lines = ["id,note", *(f"{item_id},first" for item_id in range(150))]
    (tmp_path / "shop").mkdir()
    (tmp_path / "shop/items.csv").write_text("\r\n".join(first_file_lines))
    (tmp_path / "shop/items.2.csv").write_text("id,note\n5,second\n")
    lines_df = read_export_lines(spark, str(tmp_path))
    assert [row.line_text for row in lines_df.orderBy("line_id").collect()] == [
        *first_file_lines,
        "id,note",
        "5,second",
    ]
    items_df = CsvExport(lines_df, "shop", {"items": CsvLayout("id int, note")}).table(
        "items"
    )
    assert dict(rows(items_df)) == {**dict.fromkeys(range(150), "first"), 5: "second"}


def test_reads_csv_with_inferred_and_explicit_types(spark, tmp_path):
    (tmp_path / "nics.csv").write_text('id,group_id,name\n1,7.0,"a ""b"""\n2,,c\n')
    (tmp_path / "notes.txt").write_text("not a table")
    tables = files.read_csv_folder(
        spark, str(tmp_path), {"nics": {"group_id": "bigint"}}
    )
    assert list(tables) == ["nics"]
    assert tables["nics"].dtypes == [
        ("id", "bigint"),
        ("group_id", "bigint"),
        ("name", "string"),
    ]
    assert rows(tables["nics"]) == [(1, 7, 'a "b"'), (2, None, "c")]
    assert values(
        files.read_csv(
            spark, str(tmp_path / "nics.csv"), "a string, b double, c string"
        ),
        "a",
    ) == ["1", "2"]


def test_documents_are_numbered_by_modification_time(spark, tmp_path):
    for mtime, (name, body) in enumerate(
        {"b.json": '{"Items": [{"n": 1},\n{"n": 2}]}', "a.json": "{"}.items(), 1
    ):
        (tmp_path / name).write_text(body)
        os.utime(tmp_path / name, (mtime, mtime))
    assert rows(
        files.read_documents(spark, str(tmp_path), 5), "file_id", "right(file_name, 6)"
    ) == [
        (5, "b.json"),
        (6, "a.json"),
    ]
    records_df = read_json_records(spark, str(tmp_path), "Items", "struct<n: int>")
    assert rows(records_df, "record_no", "record.n") == [(1, 1), (2, 2)]


def test_reads_json_lines_and_text_feeds(spark, tmp_path):
    (tmp_path / "lines").write_text('{"n": 1}\n\n# note\n  entry\t\r\n')
    valid_df, malformed_df = files.read_json_lines(
        spark, str(tmp_path), "struct<n: int>"
    )
    assert (rows(valid_df), malformed_df.count()) == ([(1,)], 2)
    assert values(files.read_line_feed(spark, str(tmp_path)), "entry") == [
        "entry",
        '{"n": 1}',
    ]


def test_builds_jdbc_and_mongodb_reader_settings(monkeypatch):
    # The hosts and password are dummy values.
    jdbc_catalog = {
        "name": "crm",
        "type": "postgresql",
        "jdbc": {
            "jdbcUri": "jdbc:postgresql://db.invalid/crm",
            "username": "reader",
            "password": "${ENV:CRM_SECRET}",
        },
        "tables": {
            "people": {
                "partitionColumn": "id",
                "lowerBound": 0,
                "upperBound": 900,
                "numPartitions": 9,
            }
        },
    }
    people_table = TableName("crm", "public", "people")
    with pytest.raises(DeclarationError, match="CRM_SECRET"):
        reader_settings(jdbc_catalog, people_table)
    monkeypatch.setenv("CRM_SECRET", "made-up")
    source_format, options = reader_settings(jdbc_catalog, people_table)
    assert source_format == "jdbc"
    assert (
        options.items()
        >= {
            "dbtable": "public.people",
            "password": "made-up",
            "numPartitions": "9",
        }.items()
    )
    assert reader_settings(
        {"type": "mongodb", "uri": "mongodb://docs.invalid"}, people_table
    ) == (
        "mongodb",
        {
            "connection.uri": "mongodb://docs.invalid",
            "database": "public",
            "collection": "people",
        },
    )


def test_maps_lakehouse_catalogs_to_spark_config(spark, monkeypatch):
    # The hosts and secret key are dummy values.
    monkeypatch.setenv("LAKE_KEY", "made-up")
    storage = {
        "type": "S3",
        "endpoint": "http://s3.invalid",
        "secretKey": "${ENV:LAKE_KEY}",
    }
    iceberg = {
        "name": "ice",
        "type": "iceberg",
        "metastore": {"type": "rest", "uri": "http://rest.invalid"},
    }
    delta = {
        "name": "unity",
        "type": "deltalake",
        "metastore": {"type": "unity", "host": "http://unity.invalid"},
    }
    hudi = {
        "name": "hoodie",
        "type": "hudi",
        "metastore": {"type": "HMS", "hiveMetastoreUrl": "thrift://h.invalid"},
    }
    assert external.session_settings(
        {"catalogs": [{**iceberg, "storage": storage}]}
    ) == {
        "spark.sql.catalog.ice": "org.apache.iceberg.spark.SparkCatalog",
        "spark.sql.catalog.ice.type": "rest",
        "spark.sql.catalog.ice.uri": "http://rest.invalid",
        "spark.sql.catalog.ice.io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
        "spark.sql.catalog.ice.s3.endpoint": "http://s3.invalid",
        "spark.sql.catalog.ice.s3.secret-access-key": "made-up",
    }
    assert (
        external.session_settings({"catalogs": [delta]})["spark.sql.catalog.unity.uri"]
        == "http://unity.invalid"
    )
    assert (
        external.session_settings({"catalogs": [{**hudi, "storage": storage}]}).items()
        >= {
            "spark.hadoop.hive.metastore.uris": "thrift://h.invalid",
            "spark.hadoop.fs.s3a.secret.key": "made-up",
        }.items()
    )
    with pytest.raises(DeclarationError, match="different values"):
        external.session_settings({"catalogs": [delta, hudi]})
    with pytest.raises(DeclarationError, match="when the session starts"):
        connect_graph(spark, {"catalog": [hudi], "node": [], "edge": []})
    connect_graph(spark, {"catalog": [iceberg], "node": [], "edge": []})
    assert spark.conf.get("spark.sql.catalog.ice.type") == "rest"


def test_graph_joins_tables_across_catalogs(spark, frame, tmp_path):
    namespace = create_scratch_namespace(spark, "people")
    frame("id int, name string", [(1, "ada"), (2, "bo")]).write.saveAsTable(
        f"{namespace}.person"
    )
    frame("a int, b int", [(1, 2), (2, 9)]).write.json(f"{tmp_path}/{namespace}/knows")

    def make_source(catalog: str, table: str) -> dict:
        return {
            "externalDataSource": {
                "catalog": catalog,
                "schema": namespace,
                "table": table,
            }
        }

    def make_fields(name: str, data_type: str = "LONG") -> list:
        return [{"name": name, "type": data_type}]

    person = {
        "label": "Person",
        "id": make_fields("id"),
        "attribute": make_fields("name", "STRING"),
    }
    knows = {
        "label": "knows",
        "fromNodeLabel": "Person",
        "toNodeLabel": "Person",
        "fromKey": make_fields("a"),
        "toKey": make_fields("b"),
    }
    declaration = {
        "catalog": [
            {"name": "lake", "type": "hive", "sparkCatalog": "spark_catalog"},
            {
                "name": "docs",
                "type": "files",
                "format": "json",
                "location": str(tmp_path),
            },
        ],
        "node": [{**person, "dataSourceGroup": make_source("lake", "person")}],
        "edge": [{**knows, "dataSourceGroup": make_source("docs", "knows")}],
    }
    friends = Match.start(connect_graph(spark, declaration), "Person", "a").out(
        "knows", "b"
    )
    assert rows(friends.select("a.name", "b.name")) == [("ada", "bo")]
    with pytest.raises(DeclarationError, match="unknown catalog docs"):
        connect_graph(spark, {**declaration, "catalog": declaration["catalog"][:1]})
