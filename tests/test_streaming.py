import datetime as dt
import gzip
import json
import os

from pyspark.sql import functions as F

from fleetpulse.plans.ingest import ingest_polls
from fleetpulse.schemas import LOCATION_NAMES
from fleetpulse.streaming.ingest import start_history_ingest
from tests.fixtures import activity_xml, document_xml, polls_df


def _land(polls, landing, seqs):
    """Land each poll as its own Parquet file, as the landing process would."""
    for s in seqs:
        polls.where(F.col("poll_seq") == s).coalesce(1).write.mode("append").parquet(landing)


def _docs(n):
    docs = []
    for i in range(n):
        if i == 2:
            # A truncated poll, made up for the test.
            docs.append("<Siri xmlns='http://www.siri.org.uk/siri'><ServiceDelivery>")
        else:
            docs.append(document_xml([activity_xml(item=f"p{i}a"), activity_xml(item=f"p{i}b", bearing="x" if i == 3 else "1")]))
    return docs


def _run(query):
    try:
        query.awaitTermination()
    finally:
        query.stop()


def test_stream_equals_batch_across_restart(spark, workdir):
    polls = polls_df(spark, _docs(6))
    landing, ck = os.path.join(workdir, "landing"), os.path.join(workdir, "ck")
    paths = {n: os.path.join(workdir, n) for n in ("hist", "log", "quar")}
    _land(polls, landing, [1, 2, 3])
    _run(start_history_ingest(spark, landing, [], paths["hist"], paths["log"], paths["quar"], ck,
                              available_now=True, max_files_per_trigger=1))
    _land(polls, landing, [4, 5, 6])
    _run(start_history_ingest(spark, landing, [], paths["hist"], paths["log"], paths["quar"], ck,
                              available_now=True, max_files_per_trigger=2))
    streamed = spark.read.parquet(paths["hist"]).select(*LOCATION_NAMES).collect()
    b = {n: os.path.join(workdir, "b" + n) for n in ("hist", "log", "quar")}
    batch = ingest_polls(spark, polls, [], b["hist"], b["log"], b["quar"]).collect()
    strip = lambda rows: sorted((tuple(v for k, v in r.asDict().items() if k != "id") for r in rows), key=str)
    assert strip(streamed) == strip(batch)
    ordered = sorted(streamed, key=lambda r: r.id)
    assert [r.entry_id for r in ordered] == [r.entry_id for r in sorted(batch, key=lambda r: r.id)]
    assert len({r.id for r in streamed}) == len(streamed) == 9
