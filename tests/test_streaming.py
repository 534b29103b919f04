"""Streams end equal to their batch reports, whatever order files land in and wherever they stop."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from adtrail.plans import event_reports
from adtrail.sources.tables import read_web_events
from adtrail.streaming import jobs as streams
from adtrail.streaming.partials import merge_batch


def same_rows(a, b):
    assert a.dtypes == b.dtypes
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(events, landing):
    """Three files, newest shards first, with one session id far in the future (made up for the test)."""
    sid = F.transform("event_params", lambda p: F.when(p["key"] == "ga_session_id", F.struct(
        p["key"].alias("key"), F.struct(p["value"]["string_value"].alias("string_value"), F.lit(1 << 60).alias("int_value")).alias("value"))).otherwise(p))
    odd = events.where("event_name = 'purchase'").limit(1).withColumn("event_params", sid)
    parts = [events.where("table_suffix >= '20210110'").unionByName(odd), events.where("table_suffix < '20201201'"),
             events.where("table_suffix >= '20201201' and table_suffix < '20210110'")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)


def forget_last_batch(checkpoint):
    """As after a stop between the result and the commit of the last batch."""
    last = max((p for p in Path(checkpoint, "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    os.remove(last)
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        os.remove(crc)


def test_streams_in_any_order_with_a_replayed_batch(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    land(read_web_events(spark, sf001), landing)
    events = spark.read.schema(streams.WEB_EVENTS).parquet(landing)
    jobs = {
        "channels": (streams.stream_channel_conversion, event_reports.channel_conversion_daily(events, None)),
        "sessions": (streams.stream_session_summary, event_reports.session_summary(events)),
    }
    for name, (stream, expected) in jobs.items():
        target, checkpoint = str(tmp_path / name), str(tmp_path / f"{name}-progress")
        same_rows(stream(spark, landing, target, checkpoint, max_files_per_trigger=1), expected)
        forget_last_batch(checkpoint)
        # a stop while the result was being replaced can leave nothing of a day that the batch touched
        merged = str(Path(checkpoint, "partials", "merged"))
        day, = [c for c in spark.read.parquet(merged).columns if c.endswith(("_date", "_day"))]
        touched = spark.read.parquet(merged).orderBy(F.desc("batch")).first()[day]
        for file in Path(target, f"{day}={touched}").iterdir():
            os.remove(file)
        same_rows(stream(spark, landing, target, checkpoint, max_files_per_trigger=1), expected)


def test_many_batches_leave_two_versions_of_a_day(spark, tmp_path):
    folder, target = str(tmp_path / "partials"), str(tmp_path / "result")

    def sums(parts):
        return parts.groupBy("day", "tag").agg(F.sum("n").alias("n"))

    def batch(number, rows):
        merge_batch(spark.createDataFrame(rows, "day int, tag string, n long"), number, folder, target, "day", sums, sums)

    for number in range(9):
        batch(number, [(1, "a", 1), (None, "a", 2)] if number < 8 else [(2, "b", 5), (1, "a", 1)])
    # the last batch again, as after a stop, and an empty one
    batch(8, [(2, "b", 5), (1, "a", 1)])
    batch(9, [])
    assert {tuple(r) for r in spark.read.schema("day int, tag string, n long").parquet(target).select("day", "tag", "n").collect()} == {(1, "a", 9), (None, "a", 16), (2, "b", 5)}
    assert {day.name: len(list(day.glob("side=*"))) for day in Path(folder, "merged").glob("day=*")} == {
        "day=1": 2, "day=__HIVE_DEFAULT_PARTITION__": 2, "day=2": 1}


def test_ingest_writes_shards_side_by_side(spark, tmp_path, monkeypatch):
    run, during = streams._run, []
    monkeypatch.setattr(streams, "_run", lambda *args: (during.append(int(spark.conf.get(streams.OPEN_FILES))), run(*args)))
    before = spark.conf.get(streams.OPEN_FILES)
    events = read_web_events(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    land(events, f"{tmp_path}/landing")
    landed = streams.ingest_events(spark, f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    assert during == [streams.OPEN_SHARDS] and spark.conf.get(streams.OPEN_FILES) == before
    same_rows(landed.drop("event_date"), spark.read.schema(events.schema).parquet(f"{tmp_path}/landing"))
