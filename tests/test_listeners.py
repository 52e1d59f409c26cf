"""Listener reports against plain implementations, on the small and the odd tables and on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from tempolake import schemas
from tempolake.jobs import listeners as jobs
from tempolake.plans import listeners

DAY = 86_400_000


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _day(ts):
    return dt.date(1970, 1, 1) + dt.timedelta(days=ts // DAY)


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _events(spark, rows):
    """Made-up log rows; fields that are not given are null."""
    names = schemas.LISTEN_EVENTS.names
    return spark.createDataFrame([tuple({**dict.fromkeys(names), "src_path": "p", **r}[n] for n in names) for r in rows], schemas.LISTEN_EVENTS)


def _shared(rows):
    plays = {tuple(v for k, v in sorted(r.items()) if k != "src_path") : r for r in rows if r["page"] == "play" and r["ts"] is not None and (r["length"] or 0) >= 1 and r["userId"] and r["sessionId"] is not None}
    users = defaultdict(list)
    for r in plays.values():
        users[r["userId"]].append((r["ts"], r["ts"] + 1000 * int(r["length"]), r["sessionId"], r["location"]))
    out = {}
    for user, own in users.items():
        cuts = sorted({t for a, b, _, _ in own for t in (a, b)})
        runs = [(a, b, len({s for x, y, s, _ in own if x <= a < y})) for a, b in pairwise(cuts)]
        both = [(a, b, n) for a, b, n in runs if n > 1]
        if both:
            places = {p for x, y, _, p in own if p is not None and any(x < b and a < y for a, b, _ in both)}
            out[user] = (sum(b - a for a, b, _ in both), max(n for *_, n in both), len(places), both[0][0])
    return out


def test_shared_accounts(spark, folder):
    got = {r[0]: tuple(r)[1:] for r in jobs.shared_account_suspects(spark, folder).collect()}
    assert got == _shared(_rows(folder, "listen_events"))


def test_shared_accounts_over_hours_and_nested_plays(spark):
    rng = random.Random(3)
    rows = [
        {"userId": rng.choice("ab"), "sessionId": rng.randint(1, 4), "page": "play", "ts": rng.randint(0, 20) * 600_000, "length": rng.choice([0.5, 30.9, 599.0, 9000.0]), "location": rng.choice(["x", "y", None])}
        for _ in range(60)
    ]
    got = {r[0]: tuple(r)[1:] for r in listeners.shared_account_suspects(_events(spark, rows)).collect()}
    assert got == _shared(_rows_of(rows)) and len(got) == 2


def _rows_of(rows):
    return [{**dict.fromkeys(schemas.LISTEN_EVENTS.names), **r} for r in rows]


def _funnel(rows, steps=("play", "like", "add_to_list", "upgrade"), width=7 * DAY):
    users = defaultdict(set)
    for r in rows:
        if r["ts"] is not None and r["userId"] and r["page"] in steps:
            users[r["userId"]].add((r["ts"], r["page"]))
    out = {}
    for user, events in users.items():
        starts = {ts: ts for ts, page in events if page == steps[0]}
        for k, page in enumerate(steps, 1):
            if k > 1:
                starts = {t: max(s for f, s in starts.items() if f < t) for t, p in events if p == page and any(f < t for f in starts)}
                starts = {t: s for t, s in starts.items() if t - s <= width}
            if not starts:
                break
            out[user] = (k, min(starts))
    return out


def test_upgrade_funnel(spark, folder):
    got = {r[0]: tuple(r)[1:] for r in jobs.upgrade_funnel(spark, folder).collect()}
    assert got == _funnel(_rows(folder, "listen_events"))


def test_upgrade_funnel_at_the_edges(spark):
    rng = random.Random(8)
    pages = ["play", "like", "add_to_list", "upgrade", "home"]
    rows = [{"userId": str(u), "ts": rng.randint(0, 60) * DAY // 2, "page": rng.choice(pages)} for u in range(40) for _ in range(12)]
    got = {r[0]: tuple(r)[1:] for r in listeners.upgrade_funnel(_events(spark, rows)).collect()}
    expected = _funnel(rows)
    assert got == expected and {k for k, _ in expected.values()} == {1, 2, 3, 4}


def test_royalties(spark, folder):
    plays = {tuple(r.values()): r for r in _rows(folder, "player_events") if r["page"] == "play" and r["ts"] is not None and r["artist_id"] is not None and r["userId"]}
    heard, pays = defaultdict(Counter), set()
    for r in plays.values():
        key = _day(r["ts"]).replace(day=1), r["userId"]
        heard[key][r["artist_id"]] += 1
        if r["level"] == "paid":
            pays.add(key)
    expected = defaultdict(lambda: [0, 0, 0])
    for key in pays:
        total, own = sum(heard[key].values()), heard[key]
        cents = {a: 700 * n // total for a, n in own.items()}
        for a in sorted(own, key=lambda a: (-(700 * own[a] % total), a))[: 700 - sum(cents.values())]:
            cents[a] += 1
        for a, n in own.items():
            sums = expected[key[0], a]
            sums[0], sums[1], sums[2] = sums[0] + cents[a], sums[1] + 1, sums[2] + n
    got = {(r.month, r.artist_id): [r.payout_cents, r.listeners, r.plays] for r in jobs.royalty_statements(spark, folder).collect()}
    assert got == dict(expected) and sum(v[0] for v in got.values()) == 700 * len(pays)


def test_artist_sets(spark):
    rng = random.Random(5)
    rows = [(str(u), rng.choice("ABCDEFGHIJ"), "play") for u in range(40) for _ in range(rng.choice([2, 6, 12]))]
    # two accounts play nearly everything, and some rows name no one or nothing
    rows += [(u, a, "play") for u in ("77", "78") for a in "ABCDEFGHI"] + [("", "A", "play"), (None, "A", "play"), ("1", None, "play"), ("1", "Z", "home")]
    log = spark.createDataFrame(rows * 2, "userId string, artist_id string, page string")
    own = defaultdict(set)
    for u, a, page in rows:
        if u and a and page == "play":
            own[u].add(a)
    for least in (1, 4, 9):
        counts = Counter(c for s in own.values() for n in range(2, len(s) + 1) for c in combinations(sorted(s), n))
        got = {tuple(r.artists): r.listeners for r in listeners.artist_sets(log, least).collect()}
        assert got == {c: n for c, n in counts.items() if n >= least} and got
    assert listeners.artist_sets(log.limit(0)).count() == 0


def test_audience_of_any_period(spark, folder):
    days = defaultdict(set)
    for r in _rows(folder, "listen_events"):
        if r["ts"] is not None and r["userId"]:
            days[_day(r["ts"])].add(r["userId"])
    got = {(r.first_day, r.last_day): r for r in jobs.audience_of_any_period(spark, folder).collect()}
    assert len(got) == len(days) * (len(days) + 1) // 2
    for (a, b), r in got.items():
        exact = len(set().union(*[u for d, u in days.items() if a <= d <= b]))
        assert abs(r.listeners_est - exact) <= 0.05 * exact
        assert abs(r.both_est - len(days[a] & days[b])) <= 0.05 * len(days[a] | days[b])


def _hits(found):
    return sum(len(set(r.held_out) & set(r.recommended)) for r in found) / 5 / len(found)
