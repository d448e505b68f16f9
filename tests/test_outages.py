"""Outages of producers against plain Python, whatever the order and batches of arrival."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from brute_force import decode

from tillstream.schemas import TOPIC_RECORD
from tillstream.streaming.outages import MAX_SILENCE, read_outages, start_outage_watch

START = datetime(2025, 1, 1)
HOUR = timedelta(hours=1)


def _outages(records, silence):
    """All outages by plain Python over ``(key, value, timestamp)``."""
    seen = defaultdict(set)
    for key, value, at in records:
        if key is not None:
            seen[bytes(key).decode()].add(at)
        else:
            outcome, line = decode(None if value is None else bytes(value).decode())
            seen[line["store"] if outcome == "accepted" else None].add(at)
    latest = max(map(max, seen.values()), default=None)
    found = []
    for producer, times in seen.items():
        ordered = sorted(times)
        for one, other in zip(ordered, [*ordered[1:], None], strict=True):
            if producer is not None and (other or latest) - one > silence:
                found.append((producer, one, other))
    return sorted(found, key=repr)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_late_records_and_restarts(spark, workdir):
    # Made-up records of two branches, a store and a sender without a name, some exactly the allowed silence apart.
    chance = random.Random(3)
    senders = [(b"7", b"{"), (b"", None), (None, b'{"Store":" HN"}'), (None, b"broken")]
    records = [(*chance.choice(senders), START + chance.randrange(200) * HOUR) for _ in range(60)]
    records += records[:5] + [(b"7", None, START + 300 * HOUR), (b"7", None, START + 324 * HOUR)]
    chance.shuffle(records)
    topic, folder = f"{workdir}/topic", f"{workdir}/activity"
    assert read_outages(spark, folder).count() == 0
    arrived = []
    for part in range(3):
        new = records[part::3]
        arrived += new
        rows = [(key, value, "t", part, n, at) for n, (key, value, at) in enumerate(new)]
        spark.createDataFrame(rows, TOPIC_RECORD).repartition(2).write.mode("append").parquet(topic)
        stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(topic)
        start_outage_watch(stream, folder, f"{workdir}/checkpoint", available_now=True).awaitTermination()
        assert _rows(read_outages(spark, folder)) == _outages(arrived, MAX_SILENCE)
