"""Tests for output tables as seen by external readers that do not use this library."""

from contextlib import suppress
from pathlib import Path
from unittest import mock

import duckdb
import pytest

from tests.tables import create_df
from tillcast.cli import main
from tillcast.sources.filesystem import Folder
from tillcast.sources.outputs import OutputFolder, Write, build_partition_filter


def create_yearly_df(spark, *rows):
    return create_df(spark, list(rows), "year int, note string")


def read_rows_with_duckdb(output: OutputFolder, table: str) -> list[tuple]:
    parquet_glob = f"{output.root.path(table)}/**/*.parquet"
    return sorted(
        duckdb.sql(f"SELECT year, note FROM read_parquet('{parquet_glob}')").fetchall()
    )


def test_write_supports_overwrite_append_and_partition_overwrite(spark, output):
    def write_and_read(*rows, replacing=None):
        with output.update() as update:
            update.write(
                Write("notes", create_yearly_df(spark, *rows), ["year"], replacing)
            )
        stored_df = spark.read.parquet(output.root.path("notes"))
        assert stored_df.dtypes == [("year", "int"), ("note", "string")]
        assert not rows or read_rows_with_duckdb(output, "notes") == sorted(
            stored_df.collect()
        )
        return sorted(stored_df.collect())

    assert write_and_read() == []
    assert write_and_read((1, "a"), (2, "a"), (3, "a"), replacing=[]) == [
        (1, "a"),
        (2, "a"),
        (3, "a"),
    ]
    assert write_and_read((2, "b"), replacing=[]) == [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "a"),
    ]
    assert write_and_read((2, "c"), (1, "c"), replacing=[2, 3]) == [
        (1, "a"),
        (1, "c"),
        (2, "c"),
    ]
    assert write_and_read((4, "d")) == write_and_read((4, "d")) == [(4, "d")]
    assert write_and_read(replacing=[4]) == []


def test_partition_filter_prunes_unselected_partitions(spark, output):
    with output.update() as update:
        update.write(
            Write("notes", create_yearly_df(spark, (1, "a"), (2, "b")), ["year"])
        )
    for file in Path(output.root.path("notes/year=1")).glob("*.parquet"):
        file.write_text("made unreadable for this test")
    assert output.read("notes").filter(
        build_partition_filter("year", [2, 3])
    ).collect() == [(2, "b")]
    assert (
        output.read("notes").filter(build_partition_filter("year", [])).collect() == []
    )


def test_uncommitted_update_is_not_visible_to_readers(spark, output):
    with output.update() as update:
        update.write(Write("notes", create_yearly_df(spark, (1, "old"))))
    with pytest.raises(RuntimeError), output.update() as update:
        update.write(
            Write("notes", create_yearly_df(spark, (1, "new"))),
            Write("more", create_yearly_df(spark)),
        )
        update.progress["done"] = True
        raise RuntimeError("stopped")
    assert read_rows_with_duckdb(output, "notes") == [(1, "old")]
    assert output.names() == ["notes"] and output.progress() == {}


@pytest.mark.parametrize("renames", range(9))
def test_recover_completes_commit_interrupted_after_any_rename(spark, output, renames):
    def publish(note: str, allowed: int):
        original_move, moved_names = Folder.move, []

        def move_or_interrupt(folder, name, new_name):
            if folder == output.root:
                if len(moved_names) == allowed:
                    raise InterruptedError
                moved_names.append(name)
            original_move(folder, name, new_name)

        df = create_yearly_df(spark, (1, note))
        with mock.patch.object(Folder, "move", move_or_interrupt), suppress(
            InterruptedError
        ):
            with output.update() as update:
                partition_overwrite = Write("parts", df, ["year"], replacing=[1])
                update.write(
                    Write("whole", df), partition_overwrite, Write.append("log", df)
                )
                update.progress["note"] = note

    publish("old", allowed=99)
    original_files = {file.name for file in Path(output.root.uri).rglob("*.parquet")}
    publish("new", allowed=renames)
    assert output.read("whole").collect() == [(1, "new" if renames else "old")]

    main(["recover", output.root.uri])
    assert (
        read_rows_with_duckdb(output, "whole")
        == read_rows_with_duckdb(output, "parts")
        == [(1, "new")]
    )
    assert read_rows_with_duckdb(output, "log") == [(1, "new"), (1, "old")]
    assert output.progress() == {"note": "new"}
    assert original_files < {
        file.name for file in Path(output.root.uri).rglob("*.parquet")
    }
