"""Test store commits, incremental tables and scratch storage."""

import shutil
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    to_multiset,
    run_sql,
    sample_dir,
    list_scratch_dirs,
)
from vinledger.ledger import upkeep
from vinledger.ledger.queries import ledger_compaction, ledger_upsert_latest
from vinledger.sources.growing_tables import PARTS_PER_COMPACTION, KeyedTable
from vinledger.sources.ledger import (
    PENDING_PART,
    import_ledger,
    read_ledger,
    write_ledger,
)
from vinledger.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_checkpoint_folder,
)
from vinledger.sources.store import Store
from vinledger.sources.tables import CatalogTables, FolderTables
from vinledger.sql_texts import load_sql


def test_writes_are_invisible_until_published_and_old_commits_stay_readable(
    spark, store
):
    first_commit = store.replace_all(
        "first", numbers=spark.range(2), other=spark.range(1)
    )
    folder = store.write("numbers", spark.range(5))
    assert store.read("numbers", "id BIGINT").count() == 2

    store.publish(first_commit, "second", {"numbers": [folder]})
    assert store.read("numbers", "id BIGINT").count() == 5
    assert store.read("other", "id BIGINT").count() == 1
    assert store.read("numbers", "id BIGINT", store.find("first")).count() == 2


def test_head_and_label_lookups_work_for_any_history_length(store):
    labels = [f"run/{number} *:ñ" for number in range(18)]
    for number, label in enumerate(labels):
        assert store.head().number == number
        store.publish(store.head(), label, {})
    assert [store.find(label).number for label in labels] == list(range(1, 19))
    assert store.find("run") is None


def test_publish_rejects_stale_base_commit(store):
    base_commit = store.head()
    store.publish(base_commit, "faster", {})
    with pytest.raises(FileExistsError):
        store.publish(base_commit, "slower", {})
    assert store.head().label == "faster"
    assert store.find("slower") is None


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.replace("numbers", spark.range(3))
    store_copy = Store(spark, str(shutil.copytree(store.root, tmp_path / "copy")))
    assert all(
        "/copy/" in file
        for file in store_copy.read("numbers", "id BIGINT").inputFiles()
    )


def test_keyed_table_upsert_is_idempotent_and_compacts_parts(spark, store):
    table = KeyedTable(
        store, "totals", "key BIGINT, total BIGINT", ["key"], {"total": F.sum}
    )
    batch_df = spark.range(4, numPartitions=1).selectExpr(
        "id % 2 AS key", "1L AS total"
    )
    for batch_id in [*range(PARTS_PER_COMPACTION + 1), 0, PARTS_PER_COMPACTION]:
        table.upsert(str(batch_id), batch_df)
    expected_total = 2 * (PARTS_PER_COMPACTION + 1)
    assert to_multiset(table.read()) == Counter(
        [(0, expected_total), (1, expected_total)]
    )
    assert len(store.head().folders("totals")) == 2


def test_monthly_merge_resumes_without_double_counting(spark, store):
    data_dir = sample_dir("sf0.001")
    deliveries_df = FolderTables(spark, data_dir).deliveries
    expected = run_sql(load_sql("deliveries_incremental_merge"), data_dir)

    partial_df = deliveries_df.filter("loaded_at < TIMESTAMP '2023-09-15 00:00:00Z'")
    assert 0 < upkeep.merge_confirmations(partial_df, store).count() < expected.num_rows
    *complete_parts, incomplete_part = store.head().folders("current_confirmations")
    assert_same_rows(upkeep.merge_confirmations(deliveries_df, store), expected)
    final_commit = store.head()
    parts = set(final_commit.folders("current_confirmations"))
    assert parts.issuperset(complete_parts) and incomplete_part not in parts
    assert_same_rows(upkeep.merge_confirmations(deliveries_df, store), expected)
    assert store.head() == final_commit


def test_monthly_merge_detects_added_and_removed_rows(spark, store, tmp_path):
    def merge_and_count(condition: str = "true") -> dict:
        deliveries_df = FolderTables(spark, str(tmp_path)).deliveries.filter(condition)
        merged_df = upkeep.merge_confirmations(deliveries_df, store)
        return dict(merged_df.select("vin", "confirmations").collect())

    append_rows(
        tmp_path, "deliveries", [{"vin": "A", "loaded_at": at(day)} for day in (-9, 1)]
    )
    assert merge_and_count() == {"A": 2}
    append_rows(
        tmp_path, "deliveries", [{"vin": vin, "loaded_at": at(9)} for vin in "AB"]
    )
    assert merge_and_count() == {"A": 3, "B": 1}
    assert merge_and_count("vin = 'B'") == {"B": 1}


def test_ledger_upsert_is_idempotent(spark, awkward_dir, store):
    first_df, second_df = (
        ledger_upsert_latest(spark, awkward_dir, store.root) for _ in range(2)
    )
    assert to_multiset(first_df.drop("merge_action")) == to_multiset(
        second_df.drop("merge_action")
    )
    assert ("inserted",) in to_multiset(first_df, "merge_action")
    assert ("inserted",) not in to_multiset(second_df, "merge_action")


def test_compaction_separates_pending_rows_and_retains_previous_version(
    spark, awkward_dir, store
):
    compacted_df = ledger_compaction(spark, awkward_dir, store.root)
    original_df = read_ledger(store, store.commit(1)).drop("extras", "copies")

    assert to_multiset(original_df) == to_multiset(
        FolderTables(spark, awkward_dir).feed_ledger
    )
    assert compacted_df.count() < original_df.count()
    assert set(to_multiset(store.read(PENDING_PART, "state INT"))) == {(0,)}


def test_compaction_with_data_loss_is_not_published(
    spark, awkward_dir, store, monkeypatch
):
    initial_commit = import_ledger(store, FolderTables(spark, awkward_dir))
    monkeypatch.setattr(
        upkeep, "write_ledger", lambda target, df: write_ledger(target, df.limit(3))
    )
    with pytest.raises(RuntimeError, match="size"):
        upkeep.compact_ledger(store)
    assert store.head() == initial_commit


def test_materialize_writes_to_checkpoint_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_folder(spark).removeprefix("file:") in file for file in files
    )


def test_release_deletes_only_intermediate_results(spark, awkward_dir):
    source_df = FolderTables(spark, awkward_dir).deliveries
    initial_dirs = list_scratch_dirs(spark)
    with scratch_scope():
        unscoped_df = materialize(materialize(source_df), scoped=False)
    assert len(list_scratch_dirs(spark) - initial_dirs) == 1 and to_multiset(
        unscoped_df
    ) == to_multiset(source_df)
    release(unscoped_df, source_df)
    assert list_scratch_dirs(spark) == initial_dirs and to_multiset(source_df)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_reads_tables_from_catalog(spark, awkward_dir):
    deliveries_df = FolderTables(spark, awkward_dir).deliveries
    deliveries_df.createOrReplaceGlobalTempView("deliveries")
    assert to_multiset(CatalogTables(spark, "global_temp").deliveries) == to_multiset(
        deliveries_df
    )


def test_catalog_table_is_conformed_to_declared_schema(spark, awkward_dir):
    ledger_df = FolderTables(spark, awkward_dir).feed_ledger
    catalog_df = ledger_df.withColumns({"state": col("state") == 1, "note": lit("x")})
    catalog_df.createOrReplaceGlobalTempView("feed_ledger")
    actual_df = CatalogTables(spark, "global_temp").feed_ledger
    assert actual_df.dtypes == ledger_df.dtypes and to_multiset(
        actual_df
    ) == to_multiset(ledger_df)
