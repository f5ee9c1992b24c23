"""Account sessions against a plain walk of each account's events, over stops and late arrivals."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict

import pytest

from ledgerline.operators import journeys
from ledgerline.sources.tables import read_table
from ledgerline.streaming.sessions import account_sessions, sessions_of, slots_of

from .test_streaming_restart import place, split_folder


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def sessions_by_hand(events, gap):
    accounts, found = defaultdict(list), Counter()
    for e in events:
        if e.account_id is not None and e.published_s is not None:
            accounts[e.account_id].append((e.published_s, e.message_name))
    for account, seen in accounts.items():
        visits = []
        for second, name in sorted(seen, key=lambda e: e[0]):
            if not visits or second - visits[-1][-1][0] > gap:
                visits.append([])
            visits[-1].append((second, name))
        for v in visits:
            found[(account, v[0][0], v[-1][0], len(v), sum(n == journeys.SUCCESS for _, n in v), sum(n in journeys.REJECTIONS for _, n in v))] += 1
    return found


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sessions_equal_a_walk_of_the_events(spark, data_root, which):
    events = journeys.deduplicate_events(read_table(spark, f"{data_root}/{which}", "raw_messages")).collect()
    assert rows(account_sessions(spark, f"{data_root}/{which}")) == sessions_by_hand(events, 1_800)


def test_sessions_over_stops_with_late_events_and_copies(spark, sf001, scratch):
    folder, files = split_folder(sf001, "raw_messages", "arrival_ts", 3)
    everything = sessions_by_hand(journeys.deduplicate_events(read_table(spark, sf001, "raw_messages")).collect(), 1_800)
    for i, part in enumerate(files):
        place(folder, [part])
        got = rows(account_sessions(spark, folder, f"{scratch}/out"))
        assert (got == everything) == (i == len(files) - 1)
    # the last third once more: copies change nothing
    shutil.copyfile(files[-1], f"{folder}/raw_messages-again.parquet")
    assert rows(account_sessions(spark, folder, f"{scratch}/out")) == everything


def test_the_gap_itself_still_joins(spark):
    made = [(1, 0), (1, 1800), (1, 3601), (2, -1), (2, 1799), (2, 1800)]
    events = spark.createDataFrame([(a, s, "n") for a, s in made], "account_id int, published_s bigint, message_name string")
    got = sessions_of(slots_of(events, 1_800).unionByName(slots_of(events.limit(0), 1_800)), 1_800)
    assert {tuple(r)[:4] for r in got.collect()} == {(1, 0, 1800, 2), (1, 3601, 3601, 1), (2, -1, 1800, 3)}
