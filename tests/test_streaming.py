"""Streaming jobs: files arrive one by one, the best copy of an id often last, with a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sightrank.plans import counts, top_pairs
from sightrank.sources.parquet import DETECTIONS_SCHEMA
from sightrank.streaming.counts import publish_counts, publish_top_pairs, start_counts_stream
from sightrank.streaming.runner import PROVIDER_KEY, ROCKSDB_PROVIDER, ROWS_PER_STORE, SHUFFLE_KEY, run_with_rocksdb
from sightrank.streaming.dedup import start_dedup_stream
from sightrank.streaming.sources import parquet_stream

from oracle import rows

CHUNKS = 4


def deliver(spark, tables, inbox, first, last):
    """Copy the feed into ``inbox`` as files, latest times first, so earlier copies arrive late."""
    det = spark.read.parquet(f"{tables}/detections.parquet")
    latest_first = Window.orderBy(F.col("timestamp_detected").desc(), "detection_oid", "video_camera_oid")
    ordered = det.withColumn("__b", F.ntile(CHUNKS).over(latest_first))
    for b in range(first, last + 1):
        part = ordered.where(F.col("__b") == b).drop("__b").coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(inbox, f"tmp-{b}"))
        src = [f for f in os.listdir(os.path.join(inbox, f"tmp-{b}")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(inbox, f"tmp-{b}", src), os.path.join(inbox, f"arrival-{b:03d}.parquet"))


def test_dedup_stream_laws_and_restart(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    inbox, sink, ckpt = (os.path.join(scratch, n) for n in ("inbox", "sink", "ckpt"))
    os.makedirs(inbox)
    deliver(spark, tables, inbox, 1, 2)
    start_dedup_stream(parquet_stream(spark, inbox, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    deliver(spark, tables, inbox, 3, CHUNKS)
    start_dedup_stream(parquet_stream(spark, inbox, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    det = spark.read.parquet(f"{tables}/detections.parquet")
    assert out.count() == det.select("detection_oid").distinct().count()
    assert out.select("detection_oid").distinct().count() == out.count()
    cols = [f.name for f in DETECTIONS_SCHEMA.fields]
    assert out.select(*cols).exceptAll(det.select(*cols)).count() == 0


@pytest.mark.parametrize("provider", ["default", "rocksdb"])
def test_unique_counts_stream_equals_batch(spark, data_dir, scratch, provider):
    tables = f"{data_dir}/sf0.001"
    inbox, published, ckpt = (os.path.join(scratch, n) for n in ("inbox", "published", "ckpt"))
    os.makedirs(inbox)
    if provider == "rocksdb":
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        deliver(spark, tables, inbox, 1, 2)
        start_counts_stream(parquet_stream(spark, inbox, max_files_per_trigger=1), publish_counts(published), ckpt).awaitTermination()
        deliver(spark, tables, inbox, 3, CHUNKS)
        start_counts_stream(parquet_stream(spark, inbox, max_files_per_trigger=1), publish_counts(published), ckpt).awaitTermination()
    finally:
        spark.conf.unset(PROVIDER_KEY)
    got = rows(spark.read.parquet(published).collect())
    want = rows(counts.count_unique_detections(spark, tables).collect())
    assert got == want


def test_top_pairs_stream_equals_batch(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    inbox, published, ckpt = (os.path.join(scratch, n) for n in ("inbox", "published", "ckpt"))
    os.makedirs(inbox)
    deliver(spark, tables, inbox, 1, CHUNKS)
    locs = spark.read.parquet(f"{tables}/locations.parquet")
    publish = publish_top_pairs(published, locs, 5)
    start_counts_stream(parquet_stream(spark, inbox, max_files_per_trigger=1), publish, ckpt).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(published).orderBy("item_rank").collect()]
    want = [tuple(r) for r in top_pairs.top_pairs_job(spark, tables).orderBy("item_rank").collect()]
    assert got == want


def test_state_is_spread_by_the_size_of_the_feed(spark):
    seen = []

    class Started:
        def awaitTermination(self):
            seen.append(int(spark.conf.get(SHUFFLE_KEY)))

    before = spark.conf.get(SHUFFLE_KEY)
    for rows in (0, 1_000 * ROWS_PER_STORE):
        run_with_rocksdb(spark, Started, rows)
    assert seen == [spark.sparkContext.defaultParallelism, 1_000] and spark.conf.get(SHUFFLE_KEY) == before


def test_stream_reads_single_file_table(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    from sightrank.streaming.counts import unique_counts_stream

    got = rows(unique_counts_stream(spark, tables).collect())
    assert got == rows(counts.count_unique_detections(spark, tables).collect())


@pytest.mark.parametrize("absent", ["detection_oid", "item_name", "video_camera_oid"])
def test_stream_rejects_a_file_of_another_shape(spark, data_dir, scratch, absent):
    from sightrank.streaming.dedup import REQUIRED

    inbox, sink, ckpt = (os.path.join(scratch, n) for n in ("inbox", "sink", "ckpt"))
    os.makedirs(inbox)
    deliver(spark, f"{data_dir}/sf0.001", inbox, 1, 1)
    # A made-up file that lacks one column.
    spark.read.parquet(inbox).limit(5).drop(absent).coalesce(1).write.parquet(os.path.join(scratch, "odd-shape"))
    src = [f for f in os.listdir(os.path.join(scratch, "odd-shape")) if f.endswith(".parquet")][0]
    os.replace(os.path.join(scratch, "odd-shape", src), os.path.join(inbox, "arrival-900.parquet"))
    stream = parquet_stream(spark, inbox, max_files_per_trigger=1, required=REQUIRED)
    with pytest.raises(Exception, match=f"without {absent}"):
        start_dedup_stream(stream, sink, ckpt).awaitTermination()


def test_dedup_horizon_keeps_results(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    deliver(spark, tables, inbox, 1, CHUNKS)
    sink = os.path.join(scratch, "sink")
    start_dedup_stream(parquet_stream(spark, inbox, max_files_per_trigger=2), sink, os.path.join(scratch, "c1"),
                       copy_horizon="60 days").awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == out.select("detection_oid").distinct().count() == \
        spark.read.parquet(f"{tables}/detections.parquet").select("detection_oid").distinct().count()
