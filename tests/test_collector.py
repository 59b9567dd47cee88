"""The collector stream against the separate jobs, across small triggers, restarts and failures."""

import gzip
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from fleetpulse.plans import runs
from fleetpulse.plans.ingest import ingest_polls
from fleetpulse.schemas import LOCATION_NAMES
from fleetpulse.streaming import collector
from tests.fixtures import activity_xml, document_xml, polls_df


def made_up_polls(spark):
    """Ten polls of two operators: good ones, one cut short, an empty one and one with a bad activity."""
    docs = [document_xml([activity_xml(item=f"p{i}", vehicle=f"V{i}")]) for i in range(10)]
    docs[2] = docs[2][:200]
    docs[4] = document_xml([])
    docs[6] = document_xml([activity_xml(item="p6"), activity_xml(item="bad", lat="x")])
    return polls_df(spark, docs, operator=["A", "B"] * 5)


def land(polls, folder, seqs):
    os.makedirs(folder, exist_ok=True)
    for r in polls.where(f"poll_seq in {tuple(seqs)}").collect():
        path = os.path.join(folder, f"{r.operator_code}_{r.polled_at:%Y%m%dT%H%M%S}_{r.poll_seq}.xml")
        with open(path, "w", encoding="utf-8") as f:
            f.write(r.xml)
        os.utime(path, (1_700_000_000 + r.poll_seq,) * 2)


def start(spark, workdir, files=None):
    at = lambda name: os.path.join(workdir, name)
    query = collector.start_collector(
        spark, at("landing"), [], at("history"), at("log"), at("quarantine"), at("state"), at("live"), at("published"),
        at("checkpoint"), n=2, object_name="now.json", available_now=True, max_files_per_trigger=files, landing_format="xml")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def outcome(spark, workdir):
    """Rows per operator, the history's items in order of id, the rejects, and the objects."""
    at = lambda name: os.path.join(workdir, name)
    rows = {r.operator_code: (r.n_appended, r.live_poll_seq, r.published_object, r.published_poll_seq)
            for r in collector.collected(collector.newest_state(spark, at("state")), "now.json").collect()}
    items = [r.entry_id for r in spark.read.parquet(at("history")).select(*LOCATION_NAMES).orderBy("id").collect()]
    rejects = sorted((r.poll_seq, r.reason) for r in spark.read.parquet(at("quarantine")).collect())
    vehicles = {}
    for kind in ("live", "published"):
        for operator in "AB":
            with gzip.open(os.path.join(at(kind), operator, "now.json"), "rt") as f:
                vehicles[kind, operator] = json.load(f)["data"][0]["vehicle_ref"]
    return rows, items, rejects, vehicles


# Good polls: 1 and 9 of A (3, 5 and 7 are not), all five of B.
EXPECTED = (
    {"A": (3, 9, "A/now.json", 9), "B": (5, 10, "B/now.json", 8)},
    ["p0", "p1", "p3", "p5", "p6", "p7", "p8", "p9"],
    [(3, "malformed"), (5, "empty"), (7, "bad_number")],
    {("live", "A"): "V8", ("live", "B"): "V9", ("published", "A"): "V8", ("published", "B"): "V7"})


@pytest.mark.parametrize("files", [None, 3])
def test_triggers_and_restarts_do_not_change_the_result(spark, workdir, files):
    polls = made_up_polls(spark)
    land(polls, os.path.join(workdir, "landing"), range(1, 6))
    start(spark, workdir, files)
    land(polls, os.path.join(workdir, "landing"), range(6, 11))
    start(spark, workdir, files)
    assert outcome(spark, workdir) == EXPECTED


@pytest.mark.parametrize("fails_at", [1, 2])
def test_a_failure_between_outputs_is_made_good(spark, workdir, monkeypatch, fails_at):
    polls = made_up_polls(spark)
    land(polls, os.path.join(workdir, "landing"), range(1, 6))
    start(spark, workdir)
    land(polls, os.path.join(workdir, "landing"), range(6, 11))
    publish, calls = collector.publish_documents, []

    def failing(*args, **options):
        calls.append(1)
        if len(calls) == fails_at:
            raise OSError("made up for the test")
        return publish(*args, **options)

    monkeypatch.setattr(collector, "publish_documents", failing)
    with pytest.raises(StreamingQueryException):
        start(spark, workdir)
    start(spark, workdir)
    assert outcome(spark, workdir) == EXPECTED


def test_one_stream_gives_what_separate_jobs_give(spark, sf0001):
    got = {r.operator_code: r for r in runs.run_feed_collector(spark, sf0001).collect()}
    polls = runs.polls(spark, sf0001)
    assert set(got) == {r.operator_code for r in polls.select("operator_code").distinct().collect()}
    live = {r.operator_code: r for r in runs.run_stream_latest_snapshot(spark, sf0001).collect()}
    published = {}
    for r in runs.run_stream_throttled_publish(spark, sf0001).orderBy("publish_number").collect():
        published[r.operator_code] = r
    for code, r in got.items():
        assert (r.live_poll_seq, r.live_snapshot) == ((live[code].poll_seq, live[code].snapshot) if code in live else (None, None))
        last = published.get(code)
        assert (r.published_poll_seq, r.published_snapshot) == ((last.poll_seq, last.snapshot) if last else (None, None))
        assert r.published_object == (f"{code}/current_bus_locations.json" if last else None)
        assert r.n_appended == polls.where(polls.operator_code == code).transform(runs.siri.valid_activities).count()


def test_a_poll_after_a_huge_one_gets_new_ids(spark, workdir):
    at = lambda name: os.path.join(workdir, name)
    reports = spark.createDataFrame([(1, 1 << 20), (2, 0)], "poll_seq long, position int")
    typed = ingest_polls(spark, made_up_polls(spark).limit(1), [], at("h"), at("l"), at("q")).drop("id").limit(1)
    from fleetpulse.sources.history import append_reports
    got = append_reports(spark, reports.crossJoin(typed), [], at("history"), at("log")).collect()
    assert len({r.id for r in got}) == 2
