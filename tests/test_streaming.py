"""Restartable streaming jobs: any split into batches and any restart give the same final table."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from civix import spec
from civix.plans import stream_jobs
from civix.sources.tables import read_sources, read_table
from civix.streaming.history_ingest import HistoryIngest, run_history_ingest
from civix.streaming.incremental_extract import IncrementalExtract, run_incremental_extract
from row_compare import rows_of

PERIOD = dt.date(2024, 6, 30)


def _split_files(df, n_parts, folder):
    """Write ``df`` as ``n_parts`` files ordered by version (or event_id), one per batch."""
    key = "version" if "version" in df.columns else "event_id"
    (df.withColumn("__part", F.ntile(n_parts).over(Window.orderBy(key)))
     .repartition(n_parts, "__part").drop("__part").write.mode("overwrite").parquet(folder))
    return sorted(f for f in os.listdir(folder) if f.startswith("part-"))


def test_incremental_extract_is_independent_of_batches_and_restarts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    src = read_sources(spark, d)
    changes = read_table(spark, d, "changes")
    base = tempfile.mkdtemp(prefix="civix-inc-")
    one = run_incremental_extract(spark, d, src, f"{base}/one", f"{base}/one-cp", PERIOD, file_glob="changes.parquet")
    expected = rows_of(one)

    staged = f"{base}/feed-all"
    files = _split_files(changes, 4, staged)
    feed = f"{base}/feed"
    os.makedirs(feed)
    for f in files[:2]:
        os.link(os.path.join(staged, f), os.path.join(feed, f))
    run_incremental_extract(spark, feed, src, f"{base}/two", f"{base}/two-cp", PERIOD, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(staged, f), os.path.join(feed, f))
    restarted = run_incremental_extract(spark, feed, src, f"{base}/two", f"{base}/two-cp", PERIOD,
                                        max_files_per_trigger=1)
    assert rows_of(restarted) == expected
    assert restarted.groupBy("upn").count().where("count > 1").count() == 0


def test_incremental_batch_replay_is_idempotent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    job = IncrementalExtract(read_sources(spark, d), tempfile.mkdtemp(prefix="civix-replay-"), PERIOD)
    changes = read_table(spark, d, "changes")
    job(changes.where(F.col("version") % 2 == 0), 0)
    job(changes.where(F.col("version") % 2 == 1), 1)
    first = rows_of(job.result(spark))
    job(changes.where(F.col("version") % 2 == 1), 1)
    assert rows_of(job.result(spark)) == first


def test_history_ingest_drops_copies_across_batches(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    person = read_table(spark, d, "person")
    history = read_table(spark, d, "history")
    base = tempfile.mkdtemp(prefix="civix-hist-")
    # Every event sent twice, the copy in a later batch than the original.
    doubled = history.unionByName(history)
    staged = f"{base}/all"
    _split_files(history, 3, f"{staged}/a")
    _split_files(doubled.where(F.col("event_id") % 3 == 0), 2, f"{staged}/b")
    feed = f"{base}/feed"
    os.makedirs(feed)
    for sub in ("a", "b"):
        for f in sorted(os.listdir(f"{staged}/{sub}")):
            if f.startswith("part-"):
                os.link(f"{staged}/{sub}/{f}", f"{feed}/{sub}-{f}")
    out = run_history_ingest(spark, feed, person, f"{base}/out", f"{base}/cp", max_files_per_trigger=1)
    one = run_history_ingest(spark, d, person, f"{base}/out1", f"{base}/cp1", file_glob="history.parquet")
    assert out.count() == out.select("event_id").distinct().count()
    assert rows_of(out) == rows_of(one)


def test_history_quarantine_reasons(spark):
    rows = [(1, 1, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3), " Fall ", None, None, "gp"),
            (2, 9, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3), "fall", None, None, "gp"),
            (3, 1, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3), "bogus", None, None, "gp"),
            (4, 1, dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 3), "fall", None, None, "gp"),
            (1, 1, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3), " Fall ", None, None, "gp")]
    batch = spark.createDataFrame(rows, spec.HISTORY_SCHEMA)
    person = spark.createDataFrame([(1,)], "person_id bigint")
    base = tempfile.mkdtemp(prefix="civix-q-")
    job = HistoryIngest(person, base)
    job(batch, 0)
    job(batch, 1)
    clean = job.result(spark).collect()
    assert [(r.event_id, r.kind) for r in clean] == [(1, "fall")]
    q = spark.read.parquet(f"{base}/quarantine").where("batch_id = 0").select("event_id", "reason").collect()
    assert sorted((r.event_id, r.reason) for r in q) == [
        (2, "unknown_person"), (3, "unknown_kind"), (4, "recorded_before_event")]


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    whole, split = os.path.join(data_root, "sf0.001"), str(tmp_path)
    for name in ("person", "address", "arrears", "case_notes", "dependents", "changes", "history"):
        read_table(spark, whole, name).repartition(3).write.parquet(f"{split}/{name}.parquet")
    for job in (stream_jobs.history_stream_ingest, stream_jobs.incremental_extract_run):
        expected = rows_of(job(spark, whole))
        assert expected and rows_of(job(spark, split)) == expected
