"""Study clusters, trial versions, settled statuses, crawl watches and the chain stream, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pagekit import T0, codes_frame, pages_frame, priorities_frame
from pyspark.sql import functions as F
from registrum.operators import history, reconcile, store
from registrum.plans import crawls
from registrum.schemas import SECONDARY_IDS, STORED_TRIALS
from registrum.sources.chain import page_chain
from registrum.streaming.chains import stream_page_chain

DAY = dt.timedelta(days=1)


def stored(spark, keys):
    known = {"id": 0, "source": 1, "is_deleted": 2}
    rows = [tuple(k[known[f.name]] if f.name in known else None for f in STORED_TRIALS.fields) for k in keys]
    return spark.createDataFrame(rows, STORED_TRIALS)


def test_versions_and_the_one_valid_at_a_time(spark, small_dir):
    from registrum import tables as T

    records, ranks = T.run_records(spark, small_dir), T.source_priorities(spark, small_dir)
    default = dt.datetime(2026, 1, 1)
    naive = lambda t: t.replace(tzinfo=None) if t else t
    batches = history.run_batches(records, ranks, history.run_timestamps(records, default)).collect()
    runs = defaultdict(dict)
    for r in sorted(batches, key=lambda r: (r.run_ts, r.run_id)):
        runs[r.id, r.source][r.run_ts] = tuple(r[c] for c in history.VERSIONED_COLUMNS)
    expected = {}
    for key, seen in runs.items():
        versions = []
        for ts, values in seen.items():
            if not versions or versions[-1][1] != values:
                versions.append((ts, values))
        expected[key] = versions
    table = history.trial_versions(records, ranks, default).cache()
    rows = sorted(table.collect(), key=lambda r: r.version)
    got = defaultdict(list)
    for r in rows:
        got[r.id, r.source].append((r.valid_from, tuple(r[c] for c in history.VERSIONED_COLUMNS)))
        assert r.version == len(got[r.id, r.source])
    assert got == expected
    ends = {(r.id, r.source, r.version): r.valid_to for r in rows}
    assert all(ends[i, s, n] == next((r.valid_from for r in rows if (r.id, r.source, r.version) == (i, s, n + 1)), None) for i, s, n in ends)

    as_of = {r.record_id: r for r in history.trials_as_of(records, table).collect()}
    fetched = [r for r in records.collect() if r.ingested_at and r.id and r.id.strip()]
    assert len(as_of) == len(fetched)
    for r in fetched:
        before = [(n, v) for n, v in enumerate(expected.get((r.id.strip(), r.source.strip()), []), 1) if v[0] <= r.ingested_at]
        found = as_of[r.record_id]
        assert (found.version, naive(found.valid_from)) == ((before[-1][0], naive(before[-1][1][0])) if before else (None, None))


def settle(votes, rounds=20):
    weights, last = defaultdict(lambda: 1.0), None
    for _ in range(rounds):
        now = {}
        for trial, own in votes.items():
            sums = defaultdict(float)
            for code, status in own:
                sums[status] += weights[code]
            now[trial] = min(s for s in sums if sums[s] >= max(sums.values()) - 1e-9)
        if now == last:
            break
        last, counted = now, defaultdict(list)
        for trial, own in votes.items():
            if len({c for c, _ in own}) > 1:
                for code, status in own:
                    counted[code].append(status == now[trial])
        weights = defaultdict(lambda: 1.0, {c: sum(x) / len(x) for c, x in counted.items()})
    return last


def test_unreliable_countries_lose_their_say(spark):
    rng = random.Random(11)
    votes, truth, majority = defaultdict(set), {}, 0
    for n in range(300):
        truth[f"t{n}"] = rng.choice(["completed", "ongoing", "stopped"])
        for code in rng.sample(["AA", "BB", "CC", "DD", "EE"], rng.randint(1, 5)):
            wrong = rng.random() < (0.9 if code in ("AA", "BB") else 0.05)
            votes[f"t{n}"].add((code, "withdrawn" if wrong else truth[f"t{n}"]))
    for trial, own in votes.items():
        counts = Counter(s for _, s in own)
        majority += min(counts, key=lambda s: (-counts[s], s)) == truth[trial]
    rows = [(t, c, s) for t, own in votes.items() for c, s in own]
    expected = settle(votes)
    got = reconcile.reconciled_status(spark.createDataFrame(rows, "id string, code string, status string")).collect()
    spelled = {r.status for r in got}
    assert {r.id: (r.countries, r.agreeing) for r in got} == {
        t: (len({c for c, _ in own}), sum(s == expected[t] for _, s in own)) for t, own in votes.items()
    }
    assert len(spelled) == len(set(expected.values()))
    assert sum(expected[t] == truth[t] for t in truth) > majority


def test_votes_are_read_from_protocol_lines(spark):
    blocks = spark.createDataFrame(
        [("1", "Trial protocol: DE (Completed ) FR(Ongoing) DE (completed) Gender: x ES (No)"), ("1", "Trial protocol: DE (COMPLETED)"), ("2", "none")],
        "id string, text string",
    )
    assert sorted(map(tuple, reconcile.country_votes(blocks).collect())) == [("1", "DE", "completed"), ("1", "FR", "ongoing")]


def export(no, run, ids, **more):
    """A made-up ISRCTN export of trials ``ids``; those in lower case have no title."""
    trials = "".join(f"<trial><main><trial_id>{i}</trial_id><public_title>{i if i.isupper() else ''}</public_title></main></trial>" for i in ids)
    return {"page_id": no, "run_id": run, "source": "ISRCTN", "fetched_at": T0 + run * DAY, "body": f"<trials>{trials}</trials>", **more}


def test_a_changed_layout_raises_an_alert_in_its_first_crawl(spark):
    titled = [10, 9, 10, 11, 2, 10, 1]
    rows = [export(n, n, [f"T{k}" if k < titles else f"t{k}" for k in range(12)]) for n, titles in enumerate(titled)]
    rows += [export(20 + n, n, ["A", "B"], query="steady") for n in range(7)] + [export(40, 6, [], query="down", http_status=503)]
    got = crawls.layout_alerts(pages_frame(spark, rows), codes_frame(spark), store.new_folder(spark, "alerts-test")).collect()
    found = {(r.query, r.run_id): r for r in got}
    for n, rate in enumerate(titled):
        row, earlier = found["asthma", n], titled[:n]
        usual = statistics.median(earlier) if earlier else None
        assert (row.rate, row.usual) == (rate, usual)
        assert row.spread == (statistics.median(abs(x - usual) for x in earlier) if earlier else None)
        assert row.alert == (n in (4, 6))
    assert not any(found["steady", n].alert for n in range(7))
    assert (found["down", 6].rate, found["down", 6].alert) == (None, False)


def test_retired_trials_equal_a_replay_of_all_crawls(spark):
    rng = random.Random(5)
    listings = [[i for i in "ABCDEFGHIJ" if rng.random() < 0.7] for _ in range(8)]
    listings[3] = []
    rows = [export(n, n, ids) for n, ids in enumerate(listings)] + [export(50, 5, ["Z"], query="broken", body="<html></html>")]
    report = crawls.retired_trials_report(
        pages_frame(spark, rows), codes_frame(spark), priorities_frame(spark), store.new_folder(spark, "retired-test")
    )
    got = {r.run_id: (r.listed, r.live_before, r.retired) for r in report.collect()}
    live, deleted = set(), set()
    for n, ids in enumerate(listings):
        before = len(live)
        live |= set(ids) - deleted
        gone = live - set(ids) if ids else set()
        live, deleted = live - gone, deleted | gone
        assert got[n] == (len(ids), before, len(gone))


def test_the_chain_stream_equals_the_batch_in_any_order(spark):
    rng = random.Random(21)
    rows = []
    for no in range(1, 60):
        query, page_no = rng.choice("abc"), rng.randint(1, 7)
        body = f'<table class="result"><tr><td>2017-0048{no:02}-36</td></tr></table><a href="?page=2">Next</a>' if rng.random() < 0.93 else "<p>last</p>"
        rows.append({"page_id": no, "source": "EUCTR", "query": query, "page_no": page_no, "body": body, "http_status": 200 if rng.random() < 0.95 else 503})
    pages = pages_frame(spark, rows)
    expected = {r.page_id: r.kept for r in page_chain(pages, max_pages=None).collect()}
    assert True in expected.values() and False in expected.values()
    landing, root = store.new_folder(spark, "landing"), store.new_folder(spark, "chain-stream")
    rng.shuffle(rows)
    for part in (rows[:20], rows[20:40], rows[40:]):  # each call takes up where the last one stopped
        pages_frame(spark, part).coalesce(1).write.mode("append").parquet(landing)
        got = stream_page_chain(spark, landing, root)
    assert {r.page_id: r.kept for r in got.collect()} == expected
    assert got.count() == len(expected)
