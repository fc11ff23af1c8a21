"""Tests for reading exports and for the tables and files that jobs write."""

import random
from datetime import datetime

import pytest

from perkwise import Warehouse
from perkwise.plans import preparation
from perkwise.sources import keyed_table, schemas
from perkwise.sources.batch_table import BatchTable
from perkwise.sources.keyed_table import KeyedTable
from perkwise.sources.sinks import create_local_df
from perkwise.streaming import intake
from tests.support.expected import assert_same_rows
from tests.support.tables import make_edge_case_tables, csv_line, write_warehouse

STOCK_SCHEMA = {"key": "int", "value": "string"}
OUTPUTS = ("sessions", "quarantine")


def make_stock_df(spark, rows):
    return create_local_df(spark, rows.items(), schemas.to_ddl(STOCK_SCHEMA))


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_loads_csv_directory_and_quarantines_malformed_lines(spark, tmp_path):
    # All lines are synthetic, and three are intentionally malformed.
    hotel_name = 'The "Grand", ' + 'x"' * 50_000
    valid_line = csv_line(
        session_id="a",
        user_id="guest",
        nights="2.0",
        hotel_name=hotel_name,
        gender=" F",
    )
    malformed_lines = [
        valid_line[:60],
        valid_line + ",",
        csv_line(session_id="b").replace("b", 'b"'),
    ]
    (tmp_path / "in").mkdir()
    csv_text = "\r\n".join(
        [",".join(schemas.BASE), valid_line, "", *malformed_lines, valid_line]
    )
    (tmp_path / "in" / "day 1+2.csv").write_bytes(csv_text.encode())

    loaded_df = preparation.load_session_export(
        spark, tmp_path / "in", tmp_path / "out"
    )
    assert (
        collect_sorted_rows(
            loaded_df.select("session_id", "user_id", "nights", "hotel_name", "gender")
        )
        == [("a", None, 2, hotel_name, " F")] * 2
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df.drop("line_id")) == sorted(
        ("day 1+2.csv", line) for line in malformed_lines
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_parses_multiline_records_and_quarantines_only_truncated_lines(
    spark, tmp_path, ending
):
    # Synthetic hotel names with line breaks, and lines intentionally truncated in a quoted field.
    hotel_names = [
        "plain",
        "two\nlines",
        "gap\r\n\r\nsession_id,x",
        '\n"quoted"\n',
        "a\rb",
        "x,y",
    ] * 9
    records = [
        csv_line(session_id=i, hotel_name=name) for i, name in enumerate(hotel_names)
    ]
    truncated_line = csv_line(hotel_name="cut, off").partition(" off")[0]
    lines = [
        line
        for i, record in enumerate(records)
        for line in [truncated_line] * (i % 5 == 0) + [record]
    ]
    (tmp_path / "in").mkdir()
    for filename, file_lines in {
        "a.csv": [*lines[:30], truncated_line],
        "b.csv": lines[30:],
    }.items():
        (tmp_path / "in" / filename).write_bytes(
            ending.join([",".join(schemas.BASE), *file_lines]).encode()
        )

    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    preparation.load_session_export(spark, tmp_path / "in", tmp_path / "whole")
    preparation.load_session_export(
        small_partition_session, tmp_path / "in", tmp_path / "split"
    )
    intake.stream_export_intake(
        small_partition_session, tmp_path / "in", tmp_path / "stream"
    )
    results = []
    for run in ("whole", "split", "stream"):
        sessions_df, quarantine_df = (
            spark.read.parquet(f"{tmp_path}/{run}/{output}") for output in OUTPUTS
        )
        results.append(
            collect_sorted_rows(
                sessions_df.select("line_id", "session_id", "hotel_name")
            )
        )
        assert collect_sorted_rows(quarantine_df.select("csv_line")) == [
            (truncated_line,)
        ] * (lines.count(truncated_line) + 1)
    assert results[0] == results[1] == results[2]
    assert [row[1:] for row in results[0]] == [
        (str(i), name) for i, name in enumerate(hotel_names)
    ]


def test_base_table_export_round_trips(spark, tmp_path):
    tables = make_edge_case_tables()
    for stay in tables["hotels"][::3]:
        stay["hotel_name"] = 'Two\nlines, "quoted" \\'
    # The export format supports fractional seconds only for session_end.
    for row in (*tables["sessions"], *tables["flights"], *tables["hotels"]):
        for column, value in row.items():
            if isinstance(value, datetime) and column != "session_end":
                row[column] = value.replace(microsecond=0)
    source = write_warehouse(tmp_path / "tables", **tables)
    # The second export must overwrite the first.
    preparation.base_sessions(
        spark, Warehouse(spark, source, cutoff=None), tmp_path / "out"
    )
    exported_df = preparation.base_sessions(spark, source, tmp_path / "out")

    export_dir = tmp_path / "out" / "base_sessions"
    loaded_df = preparation.load_session_export(spark, export_dir).drop("line_id")
    # Empty CSV fields are read as null.
    assert_same_rows(loaded_df.toArrow(), exported_df.replace("", None).toArrow())


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLD_EVERY", 2)
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA)
    assert not table.exists and not collect_sorted_rows(table.read())
    expected_snapshots = [dict.fromkeys(range(8), "start")]
    table.create(make_stock_df(spark, expected_snapshots[0]))
    rng = random.Random(0)
    for version in range(1, 8):
        upserts = dict.fromkeys(rng.sample(range(16), 3), f"version {version}")
        deletes = dict.fromkeys(rng.sample(range(16), 2))
        table.update(
            make_stock_df(spark, upserts), replacing=make_stock_df(spark, deletes)
        )
        retained_rows = {
            key: value
            for key, value in expected_snapshots[-1].items()
            if key not in deletes
        }
        expected_snapshots.append(retained_rows | upserts)

    reopened_table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA)
    assert collect_sorted_rows(reopened_table.read()) == sorted(
        expected_snapshots[-1].items()
    )
    for version, snapshot in enumerate(expected_snapshots):
        assert collect_sorted_rows(reopened_table.read(version)) == sorted(
            snapshot.items()
        )


def test_commits_are_idempotent_atomic_and_sequential(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), STOCK_SCHEMA).commit(
        1, make_stock_df(spark, {1: "first"})
    )
    # Simulate partial output from an interrupted write.
    (tmp_path / "v00000002").mkdir()
    (tmp_path / "v00000002" / "part-0.parquet").write_text("cut off")

    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA)
    table.commit(1, make_stock_df(spark, {1: "repeated"}))
    table.commit(2, make_stock_df(spark, {2: "second"}))
    assert collect_sorted_rows(table.read()) == [(1, "first"), (2, "second")]
    with pytest.raises(ValueError, match="cannot skip"):
        table.commit(4, make_stock_df(spark, {}))


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"), STOCK_SCHEMA)
    assert not collect_sorted_rows(table.read())
    for batch_id in (1, 2, 2):
        table.append(batch_id, make_stock_df(spark, {batch_id: "x"}))
    assert collect_sorted_rows(table.read()) == [(1, "x"), (2, "x")]


@pytest.mark.parametrize(
    ("limit", "is_small"), [("-1", False), ("1k", False), ("10MB", True)]
)
def test_is_small_uses_broadcast_threshold(spark, sample_tables, limit, is_small):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert Warehouse(session, sample_tables).is_small("sessions") == is_small
