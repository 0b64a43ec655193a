"""Tests for the table writers and the shared working directory."""

from __future__ import annotations

import random
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lastro.schemas import DATE, TEXT, schema_of
from lastro.sources import files, upserts
from lastro.sources.stores import BatchLog, PartitionedTable, partition_by_period
from lastro.sources.upserts import KeyedTable
from lastro.sources.workspace import materialized, get_shared_folder, short_lived_steps
from tests.shop import columns, collect_records
from tests.stops import stopped_at


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    schema = schema_of(key=TEXT, value=TEXT, day=DATE)
    return KeyedTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        partition_by_period(F.col("day"), "month"),
    )


def create_keyed_df(spark, entries: dict[str, tuple[str, int]]):
    """Create a DataFrame from a mapping of key to (value, month)."""
    values, months = zip(*entries.values())
    return columns(
        spark,
        key=list(entries),
        value=list(values),
        day=[date(2025, month, 5) for month in months],
    )


def collect_entries(df) -> list[tuple]:
    return sorted(
        (row["key"], (row["value"], row["day"].month)) for row in collect_records(df)
    )


def test_upserts_deletes_and_compactions_match_dict_semantics(spark, setting, table):
    rng = random.Random(3)
    keys = [f"k{i}" for i in range(30)]
    expected = dict.fromkeys(keys[:20], ("first", 1))
    table.overwrite(create_keyed_df(spark, expected))
    view_sql = table.sql()
    for batch in range(5):
        setting("spark.sql.autoBroadcastJoinThreshold", "10MB" if batch < 2 else -1)
        updates = {
            key: (str(batch), rng.choice([1, 2, 3, 3, 3]))
            for key in rng.sample(keys, 8)
        }
        deleted_keys = rng.sample(keys, 6)
        table.upsert(
            create_keyed_df(spark, updates), dropping=columns(spark, key=deleted_keys)
        )
        if batch % 2:
            table.compact(least_share=0.8)
        expected = {
            key: entry for key, entry in expected.items() if key not in deleted_keys
        } | updates
        assert (
            collect_entries(table.read())
            == collect_entries(spark.sql(view_sql))
            == sorted(expected.items())
        )

    assert collect_entries(table.read([date(2025, 3, 1)])) == sorted(
        item for item in expected.items() if item[1][1] == 3
    )
    table.compact()
    assert collect_entries(spark.read.parquet(table.path)) == sorted(expected.items())


def test_upsert_does_not_rewrite_partition_with_few_changes(
    spark, setting, table, tmp_path
):
    setting(upserts.PENDING_BYTES_SETTING, 0)
    table.overwrite(
        create_keyed_df(
            spark, {"old": ("a", 1)} | {f"other{i}": ("a", 1) for i in range(20)}
        )
    )
    january_files = set(tmp_path.glob("mes=2025-01-01/*.parquet"))
    table.upsert(
        create_keyed_df(
            spark, {"old": ("b", 1)} | {f"new{i}": ("b", 6) for i in range(20)}
        )
    )
    assert set(tmp_path.glob("mes=2025-01-01/*.parquet")) == january_files
    assert table.settled.read().count() == 41 and ("old", ("b", 1)) in collect_entries(
        table.read()
    )
    assert not list(tmp_path.glob("_staging/**/*.parquet"))


def test_pending_batches_are_merged_when_limit_is_exceeded(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "_MAX_PENDING_BATCHES", 2)
    for batch in range(5):
        table.upsert(
            create_keyed_df(spark, {"same": (str(batch), 1), f"new{batch}": ("a", 2)})
        )
    assert collect_entries(table.read()) == [
        *[(f"new{batch}", ("a", 2)) for batch in range(5)],
        ("same", ("4", 1)),
    ]
    assert len(list(tmp_path.glob("_pending/rows/lote=*"))) == 2


def test_recover_restores_partition_lost_during_compaction(spark, table, tmp_path):
    table.overwrite(
        create_keyed_df(spark, {"bystander": ("old", 1), "changed": ("old", 1)})
    )
    table.upsert(create_keyed_df(spark, {"changed": ("new", 1)}))
    with stopped_at(PartitionedTable, "clear_periods"):
        table.compact()
    shutil.rmtree(tmp_path / "mes=2025-01-01")

    table.recover()
    assert collect_entries(table.read()) == [
        ("bystander", ("old", 1)),
        ("changed", ("new", 1)),
    ]


def test_compaction_interrupted_between_moves_recovers_without_rewriting_partitions(
    spark, table, tmp_path
):
    entries = {"kept": ("old", 1), "january": ("new", 1), "february": ("new", 2)}
    table.overwrite(
        create_keyed_df(spark, {"kept": entries["kept"], "february": ("old", 1)})
    )
    table.upsert(
        create_keyed_df(spark, {key: entries[key] for key in ("january", "february")})
    )
    with stopped_at(files, "move", after=True):
        table.compact()
    staged_files = {
        file.name for file in tmp_path.glob("_staging/*/periods/*/*.parquet")
    }

    table.recover()
    assert collect_entries(spark.read.parquet(table.path)) == sorted(entries.items())
    assert staged_files and staged_files <= {
        file.name for file in tmp_path.glob("mes=*/*.parquet")
    }


def test_key_lookup_prunes_partitions_without_matching_keys(spark, table, tmp_path):
    table.overwrite(
        create_keyed_df(
            spark,
            {
                f"k{month}{digit}": ("a", month)
                for month in range(1, 7)
                for digit in range(5)
            },
        )
    )
    table.upsert(
        create_keyed_df(
            spark, {"k00": ("moved in", 2), "k01": ("stretches the keys of June", 6)}
        )
    )
    table.compact()
    for file in tmp_path.glob("mes=2025-0[13456]-01/*.parquet"):
        file.write_bytes(b"spoiled on purpose, so that reading it fails")
    matched_df = table.matching(columns(spark, key=["k23", "k00", "k70", "k99"]))
    assert collect_entries(matched_df) == [("k00", ("moved in", 2)), ("k23", ("a", 2))]


def test_reinserting_key_as_new_does_not_restore_deleted_row(spark, table):
    table.overwrite(create_keyed_df(spark, {f"k{i}": ("old", 1) for i in range(20)}))
    table.upsert(
        create_keyed_df(spark, {"other": ("new", 2)}),
        dropping=columns(spark, key=["k0"]),
        is_new=F.lit(True),
    )
    table.upsert(create_keyed_df(spark, {"k0": ("new", 2)}), is_new=F.lit(True))
    table.compact(least_share=0.5)
    assert collect_entries(table.read().filter("key IN ('k0', 'other')")) == [
        ("k0", ("new", 2)),
        ("other", ("new", 2)),
    ]


def test_view_excludes_uncommitted_upsert(spark, table):
    table.overwrite(create_keyed_df(spark, {"key": ("old", 1)}))
    view_sql = table.sql()
    with stopped_at(BatchLog, "write", after=True):
        table.upsert(create_keyed_df(spark, {"key": ("new", 1)}))
    assert (
        collect_entries(spark.sql(view_sql))
        == collect_entries(table.read())
        == [("key", ("old", 1))]
    )


def test_view_remains_valid_after_retrying_interrupted_overwrite(spark, table):
    table.overwrite(create_keyed_df(spark, {"key": ("old", 1)}))
    view_sql = table.sql()
    new_df = create_keyed_df(spark, {"key": ("new", 2)})
    with stopped_at(PartitionedTable, "overwrite", after=True):
        table.overwrite(new_df)
    table.overwrite(new_df)
    assert collect_entries(spark.sql(view_sql)) == [("key", ("new", 2))]


def test_only_scoped_materializations_are_deleted_on_exit(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialized(spark.range(3)))
    with short_lived_steps(spark):
        scoped_file = get_first_input_file(materialized(spark.range(3)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_materialized_writes_to_checkpoint_dir(spark):
    materialized_df = materialized(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def create_fake_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_folder(create_fake_session("local[8]"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(create_fake_session("yarn"))
