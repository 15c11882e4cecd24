"""Streaming jobs survive restarts: a stream stopped after part of the feed
and restarted on the rest gives the same rows as one uninterrupted run, and
both equal the batch statement of the result."""

import uuid

import pytest

from oracle import compare

from fundlens.plans.reference_sql import reference_sql
from fundlens.schemas import TABLES
from fundlens.sources.tables import read_table
from fundlens.streaming import feed_streams


def _split_feed(spark, data_dir, folder, parts=4):
    """Write the feed as ``parts`` files cut by response id (later files
    also hold responses fetched earlier, i.e. late arrivals)."""
    feed = read_table(spark, data_dir, "doc_feed")
    lo, hi = feed.agg({"response_id": "min"}).first()[0], feed.agg({"response_id": "max"}).first()[0]
    width = (hi - lo) // parts + 1
    paths = []
    for p in range(parts):
        chunk = feed.where((feed.response_id >= lo + p * width) & (feed.response_id < lo + (p + 1) * width))
        path = f"{folder}/part-{p}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _restart_equals_single_run(spark, sf001, tmp_path, runner, sql_name):
    chunks = _split_feed(spark, sf001, str(tmp_path / "chunks"))
    live = tmp_path / "live"
    live.mkdir()
    tag = uuid.uuid4().hex[:8]
    # First run sees half of the feed, then the job stops.
    for path in chunks[:2]:
        spark.read.parquet(path).write.parquet(str(live / path.rsplit("/", 1)[1]))
    runner(spark, f"{live}/*", tag, 1)
    # More responses land; the restarted job picks up only the new files.
    for path in chunks[2:]:
        spark.read.parquet(path).write.parquet(str(live / path.rsplit("/", 1)[1]))
    resumed = runner(spark, f"{live}/*", tag, 1)
    once = runner(spark, f"{live}/*", uuid.uuid4().hex[:8], None)
    assert _rows(resumed) == _rows(once)
    ok, msg = compare(resumed, sf001, reference_sql(sql_name))
    assert ok, msg


def test_current_documents_restart(spark, sf001, tmp_path):
    _restart_equals_single_run(spark, sf001, tmp_path, feed_streams.run_current_documents, "current_feed_documents")


def test_hourly_counts_restart(spark, sf001, tmp_path):
    _restart_equals_single_run(spark, sf001, tmp_path, feed_streams.run_hourly_counts, "hourly_fetch_counts")


def test_round_totals_restart(spark, sf001, tmp_path):
    _restart_equals_single_run(spark, sf001, tmp_path, feed_streams.run_round_totals, "company_round_totals")


def test_fetch_bursts_restart(spark, sf001, tmp_path):
    _restart_equals_single_run(spark, sf001, tmp_path, feed_streams.run_fetch_bursts, "fetch_bursts")


def test_new_round_alerts_restart(spark, sf001, tmp_path):
    def run(spark, feed_path, tag, files):
        return feed_streams.run_new_round_alerts(spark, feed_path, sf001, tag, files)

    _restart_equals_single_run(spark, sf001, tmp_path, run, "new_round_alerts")


def test_late_response_joins_two_bursts(spark, tmp_path):
    # Made-up responses: the last to arrive lies between the others.
    found, tag = [], uuid.uuid4().hex[:8]
    for number, time in enumerate(("10:00:00", "11:59:59", "11:00:00", "10:59:59.999999")):
        row = spark.sql(f"select {number}L response_id, 'company' kind, timestamp'2013-05-20 {time}' fetched_at, 200 http_status")
        row.write.parquet(str(tmp_path / f"part-{number}"))
        rows = feed_streams.run_fetch_bursts(spark, f"{tmp_path}/part-*", tag).collect()
        found.append(sorted(row.responses for row in rows))
    assert found == [[1], [1, 1], [1, 2], [4]]


@pytest.mark.parametrize("job", ["stream_current_documents", "feed_hourly_fetch_counts", "stream_company_round_totals",
                                 "stream_new_round_alerts", "feed_fetch_bursts"])
def test_empty_feed_gives_an_empty_table(spark, tmp_path, job):
    for name in ("doc_feed", "seed_lists", "company_docs"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert getattr(feed_streams, job)(spark, str(tmp_path)).collect() == []


def test_hourly_counts_take_late_responses(spark, tmp_path):
    # Made-up responses: those that arrive last were fetched ten days earlier.
    runs, tag = [], uuid.uuid4().hex[:8]
    for number, day in enumerate(("2013-05-20", "2013-05-10")):
        row = spark.sql(f"select {number}L response_id, 'company' kind, timestamp'{day} 10:30:00' fetched_at, 200 http_status")
        row.write.parquet(str(tmp_path / f"part-{number}"))
        runs.append(feed_streams.run_hourly_counts(spark, f"{tmp_path}/part-*", tag).count())
    assert runs == [1, 2]
