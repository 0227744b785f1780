"""Tests for atomic commits, upserts, scratch storage and key lookups."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from tallydesk.operators import joins
from tallydesk.session import create_literal_df, session_settings
from tallydesk.storage import store as store_module
from tallydesk.storage.keyed import CounterTable, UpsertTable
from tallydesk.storage.scratch import materialize, get_shared_folder
from tallydesk.storage.store import Store
from tests.compare import assert_same_rows
from tests.stops import stopped


@pytest.fixture
def open_store(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store"))


def test_tables_and_metadata_commit_atomically(spark, open_store):
    with open_store().transaction(step=1) as transaction:
        transaction.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with stopped("before the commit"), open_store().transaction(step=2) as transaction:
        transaction.replace("a", spark.range(10))
        transaction.append("b", spark.range(10))
    store = open_store()
    assert (store.read("a").count(), store.read("b").count(), store.notes) == (
        1,
        2,
        {"step": 1},
    )


def test_reopened_store_loads_latest_version(open_store):
    for version in range(1, 10):
        open_store().note(seen=version)
        assert (open_store().version, open_store().notes) == (
            version,
            {"seen": version},
        )


def test_concurrent_writer_cannot_overwrite_commit(open_store):
    first_writer = open_store()
    second_writer = open_store()
    first_writer.note(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.note(writer="second")
    assert open_store().notes == {"writer": "first"}


def test_replaced_folders_stay_readable_and_are_listed_as_unused(spark, open_store):
    store = open_store()
    with store.transaction() as transaction:
        transaction.replace("a", spark.range(3))
    previous_path = store.location("a")
    with store.transaction() as transaction:
        transaction.replace("a", spark.range(5))
        assert open_store().unused_folders() == []
    assert store.unused_folders() == [previous_path]
    assert spark.read.parquet(previous_path).count() == 3


def test_appends_are_compacted_without_data_loss(spark, open_store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 2)
    store = open_store()
    for i in range(5):
        with store.transaction() as transaction:
            route = when(col("id") % 2 == 0, "even").otherwise("odd")
            transaction.append_routed(
                spark.range(2 * i, 2 * i + 2), route, {"even": ["id"], "odd": ["id"]}
            )
    assert len(store.parts("even")) == 2
    assert_same_rows(
        spark.read.parquet(store.location("even")), [(0,), (2,), (4,), (6,), (8,)]
    )


@pytest.mark.parametrize(
    ("kind", "values"), [(UpsertTable, [2, 3, 4]), (CounterTable, [3, 4, 6])]
)
def test_keyed_tables_merge_updates_across_compactions(spark, open_store, kind, values):
    store = open_store()
    table = kind("counts", ("key",), max_parts=2)
    for rows in ([("a", 1), (None, 1)], [("a", 2), ("b", 2)], [(None, 3)], [("b", 4)]):
        with store.transaction() as transaction:
            table.update(
                transaction, create_literal_df(spark, rows, "key string, value bigint")
            )
    assert len(store.parts("counts")) == 2
    assert_same_rows(table.read(store), zip(["a", None, "b"], values, strict=True))


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("words", [1, 16, joins.FILTER_WORDS])
def test_key_lookup_is_exact_despite_filter_false_positives(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    rows = [(i, f"k{i % 700}") for i in range(1000)] + [(-1, None)]
    lookup_keys = {f"k{i}" for i in range(0, 900, 3)}
    df = create_literal_df(spark, rows, "number int, key string")
    keys_df = create_literal_df(
        spark, [(key,) for key in [*lookup_keys, "k0", None]], "key string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            joins.rows_with_keys(df, keys_df, "key"),
            [r for r in rows if r[1] in lookup_keys],
        )
        assert_same_rows(
            joins.rows_without_keys(df, keys_df, "key"),
            [r for r in rows if r[1] not in lookup_keys],
        )
