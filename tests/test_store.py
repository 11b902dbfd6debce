from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epistrata.sources.scratch import (
    materialize,
    materialized,
    scratch_folder,
    scratch_scope,
    staged,
)
from epistrata.sources.store import ConcurrentWriteError, MissingValueError, Store
from epistrata.tables import CONFORMED, DIM_DATE, DIM_LOCATION, FACTS, RAW
from tests.support import (
    arrow_table,
    case_row,
    day,
    append_rows,
    create_df,
    raw_row,
    collect_sorted_rows,
)


def incoming_wins(stored, incoming):
    return stored.join(incoming, "report_date", "left_anti").unionByName(incoming)


def test_unwritten_table_is_empty_with_declared_columns(store):
    assert store.read(FACTS).columns == FACTS.columns
    assert store.read(FACTS).isEmpty()


def test_failed_transaction_rolls_back_and_deletes_uncommitted_files(
    spark, store, tmp_path
):
    append_rows(store, CONFORMED, [case_row(1, 0, 5)])
    files_before = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(OSError, match="stopped"), store.transaction() as transaction:
        transaction.append(
            DIM_DATE, create_df(spark, DIM_DATE, [{"full_date": day(0)}])
        )
        transaction.replace(CONFORMED, create_df(spark, CONFORMED, [case_row(2, 0, 6)]))
        assert collect_sorted_rows(transaction.read(CONFORMED), "id") == [(2,)]
        assert collect_sorted_rows(store.read(CONFORMED), "id") == [(1,)]
        raise OSError("stopped")
    assert collect_sorted_rows(store.read(CONFORMED), "id") == [(1,)]
    assert store.read(DIM_DATE).isEmpty()
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_snapshot_is_isolated_from_later_commits(spark, store):
    append_rows(store, CONFORMED, [case_row(1, 0, 5)])
    snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace(CONFORMED, create_df(spark, CONFORMED, [case_row(2, 0, 6)]))
    assert collect_sorted_rows(snapshot.read(CONFORMED), "id") == [(1,)]


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_transaction:
        stale_transaction.append(
            CONFORMED, create_df(spark, CONFORMED, [case_row(1, 0, 5)])
        )
        append_rows(store, CONFORMED, [case_row(2, 0, 6)])
    assert collect_sorted_rows(store.read(CONFORMED), "id") == [(2,)]


def test_empty_append_creates_no_commit(store):
    append_rows(store, CONFORMED, [case_row(1, 0, 5)])
    append_rows(store, CONFORMED, [])
    assert store.snapshot().version == 1


def test_merge_rewrites_only_affected_partitions(spark, store):
    append_rows(
        store, CONFORMED, [case_row(1, 0, 5), case_row(2, 50, 6), case_row(3, 51, 7)]
    )
    files_before = set(store.read(CONFORMED).inputFiles())
    with store.transaction() as transaction:
        transaction.merge(
            CONFORMED,
            create_df(spark, CONFORMED, [case_row(4, 50, 8), case_row(5, 99, 9)]),
            incoming_wins,
        )
    assert collect_sorted_rows(store.read(CONFORMED), "id", "confirmed") == [
        (1, 5),
        (3, 7),
        (4, 8),
        (5, 9),
    ]
    assert (
        len(files_before & set(store.read(CONFORMED).inputFiles()))
        == len(files_before) - 1
    )
    assert len(store.unused_folders()) == 1


def test_merging_new_date_into_existing_partition_rewrites_no_files(spark, store):
    append_rows(store, CONFORMED, [case_row(1, 0, 5)])
    with store.transaction() as transaction:
        assert (
            transaction.merge(
                CONFORMED,
                create_df(spark, CONFORMED, [case_row(2, 1, 8)]),
                incoming_wins,
            )
            == 1
        )
    assert (
        len(
            {
                folder.rpartition("=")[2]
                for folder in store.snapshot().folders(CONFORMED)
            }
        )
        == 1
    )
    assert store.unused_folders() == []


def test_remove_rewrites_only_batches_with_matching_rows(store):
    for rows in ([raw_row(1), raw_row(2)], [raw_row(3)], [raw_row(4)]):
        append_rows(store, RAW, rows)
    last_batch = store.snapshot().folders(RAW)[-1]
    with store.transaction() as transaction:
        transaction.remove(RAW, F.col("row_id").isin(2, 3))
    assert collect_sorted_rows(store.read(RAW), "row_id") == [
        (1,),
        (4,),
    ] and last_batch in store.snapshot().folders(RAW)


def test_append_rejects_null_or_missing_required_column(spark, store):
    df = create_df(spark, CONFORMED, [case_row(1, 0, 5), case_row(2, 1, None)])
    for invalid_df, column in (
        (df, "confirmed"),
        (df.limit(1).drop("report_date"), "report_date"),
    ):
        with pytest.raises(
            MissingValueError, match=column
        ), store.transaction() as transaction:
            transaction.append(CONFORMED, invalid_df)
    assert store.snapshot().version == 0


def test_snapshot_resolves_latest_version_after_each_commit(store):
    for version in range(1, 20):
        with store.transaction() as transaction:
            transaction.marks["number"] = version
        assert (store.snapshot().version, store.snapshot().marks) == (
            version,
            {"number": version},
        )


def test_merge_updates_rows_without_modifying_attached_files(spark, store, tmp_path):
    export_path = tmp_path / "export.parquet"
    pq.write_table(
        arrow_table(
            CONFORMED, [case_row(1, 0, 5), case_row(2, 50, 6), case_row(3, 51, 7)]
        ),
        export_path,
    )
    original_bytes = export_path.read_bytes()
    with store.transaction() as transaction:
        transaction.attach(CONFORMED, export_path)
    for confirmed in (8, 9):
        with store.transaction() as transaction:
            transaction.merge(
                CONFORMED,
                create_df(spark, CONFORMED, [case_row(None, 50, confirmed)]),
                incoming_wins,
            )
    assert [
        confirmed
        for _, confirmed in collect_sorted_rows(
            store.read(CONFORMED), "id", "confirmed"
        )
    ] == [5, 7, 9]
    assert export_path.read_bytes() == original_bytes


def test_new_surrogate_keys_exceed_orphaned_fact_foreign_keys(store):
    append_rows(store, FACTS, [case_row(0, 0, 5) | {"date_id": 1, "location_id": 70}])
    append_rows(store, DIM_LOCATION, [{"country_region": name} for name in "ABC"])
    ids = {
        location_id
        for (location_id,) in collect_sorted_rows(
            store.read(DIM_LOCATION), "location_id"
        )
    }
    assert len(ids) == 3 and min(ids) > 70


def test_partition_width_is_fixed_after_first_commit(spark, store):
    append_rows(store, CONFORMED, [case_row(1, 0, 5)])
    with Store(spark, store.root.path, partition_days=1).transaction() as transaction:
        transaction.merge(
            CONFORMED, create_df(spark, CONFORMED, [case_row(2, 0, 6)]), incoming_wins
        )
    assert collect_sorted_rows(store.read(CONFORMED), "id") == [(2,)]


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(3), "test") as staged_df:
        path = Path(urlsplit(staged_df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_materialized_deletes_intermediates_on_return_and_result_on_scope_exit(spark):
    @materialized
    def twice_stored(df):
        return materialize(df, "twice_stored_step")

    def list_scratch_labels():
        return [
            path.name.split("-")[0]
            for path in Path(spark.conf.get("spark.checkpoint.dir")).glob(
                "twice_stored*"
            )
        ]

    with scratch_scope():
        assert twice_stored(spark.range(3)).count() == 3 and list_scratch_labels() == [
            "twice_stored"
        ]
    assert list_scratch_labels() == []


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
