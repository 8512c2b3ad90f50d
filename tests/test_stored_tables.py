"""Tests that stored tables and streams give the same result regardless of batching, ordering, replays and failures."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, pmod, raise_error, when

from tests.comparing import assert_same_rows, get_file_mtimes, run_sql
from tillcast.plans import maintenance, maintenance_sql
from tillcast.session import CLUSTER_DEFAULTS, SHUFFLE_PARTITIONS_KEY
from tillcast.sources.forecast_store import ForecastStore
from tillcast.sources.keyed_table import KeyedTable, partition_by_id, partition_by_year
from tillcast.sources.line_store import LineStore
from tillcast.sources.tables import read_order_lines, read_table
from tillcast.streaming import consumers, jobs, jobs_sql
from tillcast.streaming.inbox import drain_inbox


def test_keyed_table_matches_dict_semantics_across_compactions(spark, tmp_path):
    rng, expected = random.Random(1), {}
    for batch_id, batch_size in enumerate([42, 6, 6, 6, 6, 20, 6, 6]):
        table, previous_state = (
            KeyedTable(
                spark,
                str(tmp_path),
                ["key"],
                partition_by_id("key", 5),
                compact_every=3,
            ),
            expected,
        )
        keys = rng.sample(range(batch_size + 6), batch_size)
        upserts, deleted_keys = {key: batch_id for key in keys[2:]}, keys[:2]
        upserts_df = spark.createDataFrame(list(upserts.items()), "key int, value int")
        table.upsert(
            f"batch-{batch_id}",
            upserts_df,
            spark.createDataFrame([(key,) for key in deleted_keys], "key int"),
        )
        expected = {
            key: value
            for key, value in {**previous_state, **upserts}.items()
            if key not in deleted_keys
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert dict(table.written_by(f"batch-{batch_id}").collect()) == upserts
        if batch_id:
            replaced_df = table.lookup(
                upserts_df.select("key"), before=f"batch-{batch_id}"
            )
            assert dict(replaced_df.collect()) == {
                key: value for key, value in previous_state.items() if key in upserts
            }
    commit_types = [folder.name.split("-")[1] for folder in sorted(tmp_path.glob("0*"))]
    assert commit_types == [
        "full",
        "delta",
        "delta",
        "merged",
        "delta",
        "delta",
        "full",
        "delta",
    ]


def test_load_splits_large_key_range_across_tasks(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = KeyedTable(spark, str(tmp_path), ["id"], partition_by_id("id"))
    table.load(
        "start",
        spark.range(20_000).union(spark.range(5000)).withColumn("value", 2 * col("id")),
    )
    assert sorted(table.read().collect()) == [(key, 2 * key) for key in range(20_000)]
    assert len(list(tmp_path.glob("*-full-start/key_range=0/part-*"))) > 1


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], partition_by_id("id"))
    amounts_df = spark.range(2).withColumn("amount", lit(5))
    table.accumulate("first", amounts_df)
    failing_df = amounts_df.withColumn(
        "amount", when(amounts_df.id > 0, raise_error("lost")).otherwise(1)
    )
    for write in (table.accumulate, table.upsert):
        with pytest.raises(Exception, match="lost"):
            write("second", failing_df)
    assert dict(table.read().collect()) == {0: 5, 1: 5}
    for batch_id in ("second", "first", "second"):
        table.accumulate(batch_id, amounts_df)
    assert dict(table.read().collect()) == {0: 10, 1: 10}


def test_merge_handles_out_of_order_and_duplicate_changes(spark, awkward_dir, tmp_path):
    store = LineStore(spark, str(tmp_path), lines_per_range=1000)
    changes_df = read_table(spark, awkward_dir, "order_line_changes")
    store.load_lines(read_order_lines(spark, awkward_dir))
    store.load_totals()
    store.load_features()
    is_recent = dayofmonth("changed_at") > 15
    for batch_id, batch_df in {
        "new": changes_df.filter(is_recent),
        "old": changes_df.filter(~is_recent),
        "all": changes_df,
    }.items():
        store.merge_changes(batch_id, batch_df)
        store.update_totals(batch_id)
        store.update_features(batch_id)
    assert_same_rows(
        store.current_lines(),
        run_sql(maintenance_sql.MERGE_LINE_CHANGES, awkward_dir).to_pylist(),
    )
    expected_features = run_sql(
        maintenance_sql.REFRESH_FEATURES_AFTER_CHANGES, awkward_dir
    )
    assert_same_rows(store.features.read(), expected_features.to_pylist())
    assert (
        store.versions.written_by("all").isEmpty()
        and store.features.written_by("all").isEmpty()
    )


def test_forecast_versions_are_deduplicated_across_overlapping_batches(
    spark, awkward_dir, tmp_path
):
    store = ForecastStore(spark, str(tmp_path))
    log_df = read_table(spark, awkward_dir, "forecast_log")
    store.log("late", log_df.filter("month(issued_at) >= 2"))
    store.log("early", log_df.filter("month(issued_at) <= 2"))
    expected = run_sql(maintenance_sql.UPSERT_CURRENT_FORECASTS, awkward_dir)
    assert_same_rows(store.current.read().drop("issued_at"), expected.to_pylist())


@pytest.mark.parametrize(
    "job",
    [
        maintenance.merge_line_changes,
        maintenance.refresh_features_after_changes,
        maintenance.upsert_current_forecasts,
    ],
)
def test_rerun_does_not_modify_files(spark, awkward_dir, tmp_path, job):
    n_rows = job(spark, awkward_dir, str(tmp_path)).count()
    mtimes_before = get_file_mtimes(tmp_path)
    assert job(spark, awkward_dir, str(tmp_path)).count() == n_rows
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.stream_monthly_sales, jobs_sql.STREAM_MONTHLY_SALES),
        (jobs.stream_corrected_totals, jobs_sql.STREAM_CORRECTED_TOTALS),
        (jobs.stream_late_changes, jobs_sql.STREAM_LATE_CHANGES),
        (jobs.stream_store_lags, jobs_sql.STREAM_STORE_LAGS),
        (jobs.stream_forecast_errors, jobs_sql.STREAM_FORECAST_ERRORS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stream_recovers_from_failure_between_sink_and_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch, job, sql
):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, batch_id, *args):
        original_upsert(table, batch_id, *args)
        if batch_id == "stream_1":
            raise RuntimeError("simulated outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated outage"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), run_sql(sql, awkward_dir).to_pylist()
    )


def deliver(spark, folder, batches, consumer):
    for batch_id, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{folder}/inbox/{batch_id}")
        drain_inbox(spark, str(folder), batch_df.schema, consumer)


def test_changes_are_deduplicated_regardless_of_arrival_delay(
    spark, awkward_dir, tmp_path, configure
):
    configure(CLUSTER_DEFAULTS)
    changes_df = read_table(spark, awkward_dir, "order_line_changes")
    lateness_table = KeyedTable(
        spark, f"{tmp_path}/days", ["change_date"], partition_by_year("change_date")
    )
    batches = [
        changes_df.filter("change_id % 2 = 0"),
        changes_df.filter("change_id % 3 = 0"),
        changes_df,
        changes_df,
    ]
    deliver(
        spark, tmp_path, batches, partial(consumers.keep_lateness, days=lateness_table)
    )
    assert_same_rows(
        lateness_table.read(),
        run_sql(jobs_sql.STREAM_LATE_CHANGES, awkward_dir).to_pylist(),
    )


def test_store_lags_are_independent_of_arrival_order(spark, awkward_dir, tmp_path):
    ledger_df = read_table(spark, awkward_dir, "store_ledger")
    lags_table = KeyedTable(
        spark, f"{tmp_path}/coming", ["store_id"], partition_by_id("store_id")
    )
    batches = [
        ledger_df.filter(pmod(F.hash("entry_id"), 4) == bucket) for bucket in range(4)
    ]
    deliver(
        spark, tmp_path, batches, partial(consumers.keep_store_lags, coming=lags_table)
    )
    assert_same_rows(
        lags_table.read().drop("basis"),
        run_sql(jobs_sql.STREAM_STORE_LAGS, awkward_dir).to_pylist(),
    )


def test_local_stream_uses_one_state_partition_per_core(
    spark, awkward_dir, tmp_path, configure
):
    configure({SHUFFLE_PARTITIONS_KEY: "200"})
    jobs.stream_monthly_sales(spark, awkward_dir, str(tmp_path))
    assert (
        len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "200"


def test_backfill_rejects_output_dir_from_different_source(
    spark, awkward_dir, empty_dir, tmp_path
):
    jobs.stream_late_changes(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other data"):
        jobs.stream_late_changes(spark, awkward_dir, str(tmp_path))
