"""Level shifts and channel effects against plain versions, and visitors around midnight."""

import datetime as dt
import math
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from emporium.functions.web import route
from emporium.operators.segments import level_segments
from emporium.plans import audience
from emporium.plans.behavior import clean_rows
from emporium.plans.web import parsed_requests


def worth(a, e, penalty):
    return (a * math.log(a / e) if a else 0.0) - penalty


def every_cut(counts, expected, penalty):
    """The best segmentation of all that exist."""
    n, best = len(counts), None
    for cuts in range(n):
        for inner in combinations(range(1, n), cuts):
            edges = [0, *inner, n]
            value = sum(worth(counts[a:b].sum(), expected[a:b].sum(), penalty) for a, b in zip(edges, edges[1:]))
            if best is None or value > best[0] + 1e-9:
                best = value, edges[:-1]
    return best[1] if best else []


@pytest.mark.parametrize("seed", range(40))
def test_segments_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 11))
    counts = rng.poisson(np.where(np.arange(n) < n // 2, 2, rng.choice([0, 2, 20])))
    expected = rng.integers(1, 4, n)
    penalty = rng.choice([0.0, 1.0, 4.0])
    assert level_segments(counts, expected, penalty) == every_cut(counts, expected, penalty)


def test_no_hours_have_no_segments():
    assert level_segments(np.array([]), np.array([]), 1.0) == []


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_shifts_equal_a_plain_search(spark, request, dataset):
    parsed = parsed_requests(spark, request.getfixturevalue(dataset))
    rows = parsed.select(route("path").alias("route"), F.unix_micros("req_ts").alias("us"), "status").toPandas()
    rows["hour"] = rows.us // 3_600_000_000
    first, size = rows.hour.min(), rows.hour.max() - rows.hour.min() + 1
    got = audience.level_shifts(parsed).toPandas()
    assert set(got.route) == set(rows.route)
    for name in sorted(set(rows.route))[:2]:
        own = rows[rows.route == name]
        a = own.groupby("hour").size().reindex(range(first, first + size), fill_value=0).to_numpy()
        errors = own[own.status.between(500, 599)].groupby("hour").size().reindex(range(first, first + size), fill_value=0)
        usual = np.array([a[h % 24::24].mean() for h in range(size)])
        for measure, counts, expected in (("load", a, usual), ("errors", errors.to_numpy(), a)):
            used = np.flatnonzero(expected > 0)
            c, e = counts[used], expected[used]
            a_sum, e_sum, best = np.append(0, c.cumsum()), np.append(0, e.cumsum()), [0.0]
            for end in range(1, len(used) + 1):  # forwards, unlike the library
                best.append(max(best[s] + worth(a_sum[end] - a_sum[s], e_sum[end] - e_sum[s], 2 * math.log(size))
                                for s in range(end)))
            part = got[(got.route == name) & (got.measure == measure)].sort_values("segment_start")
            assert part.hours.sum() == len(used)
            starts = np.append(0, part.hours.cumsum())
            sums = [(c[x:y].sum(), e[x:y].sum()) for x, y in zip(starts, starts[1:])]
            assert np.allclose(part.level, [x / y for x, y in sums])
            assert math.isclose(sum(worth(x, y, 2 * math.log(size)) for x, y in sums), best[-1], abs_tol=1e-6)


def chances(journeys, without=None):
    """Chance of a purchase by following the moves for a long time, instead of solving for it."""
    moves = {}
    for path in journeys:
        for a, b in zip(path, path[1:]):
            moves.setdefault(a, {}).setdefault(b, 0)
            moves[a][b] += 1
    at, bought = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = {}
        for place, weight in at.items():
            for target, n in moves[place].items():
                share = weight * n / sum(moves[place].values())
                if target == "bought":
                    bought += share
                elif target not in ("lost", without):
                    after[target] = after.get(target, 0) + share
        at = after
    return bought


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_removal_effects_equal_followed_journeys(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    clean = clean_rows(spark, folder, "user_id", "event_ts", "channel", "action").toPandas()
    users = clean[clean.user_id.notna()].sort_values(["user_id", "event_ts", "log_id"])
    journeys = []
    for _, own in users.groupby("user_id"):
        path = ["start"]
        for channel, action in zip(own.channel.fillna("unknown"), own.action):
            path.append(f"in {channel}")
            if action == "buy":
                journeys.append(path + ["bought"])
                path = ["start"]
        if len(path) > 1:
            journeys.append(path + ["lost"])
    usual, buys = chances(journeys), (users.action == "buy").sum()
    for row in audience.channel_removal_effects(spark, folder).collect():
        effect = 1 - chances(journeys, f"in {row.channel}") / usual
        assert math.isclose(row.removal_effect, effect, abs_tol=1e-6)
        assert math.isclose(row.purchases_lost, effect * buys, abs_tol=1e-6 * buys)
        assert row.events == (users.channel.fillna("unknown") == row.channel).sum()


def test_channels_without_purchases_and_without_rows():
    moves = pd.DataFrame([(None, "app", 3), ("app", None, 3)], columns=["source", "target", "n"])
    assert audience.removal_effects(moves).values.tolist() == [["app", 3, None, None]]
    assert audience.removal_effects(moves[:0]).empty


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_users_of_ranges_are_close(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    rows = clean_rows(spark, folder, "event_date", "user_id").toPandas().dropna(subset=["user_id"])
    users = {day: set(own) for day, own in rows.groupby("event_date").user_id}
    got = audience.distinct_users_any_range(spark, folder).collect()
    days = sorted(users)
    assert {(r.from_date, r.to_date) for r in got} == {(a, b) for a in days for b in days if a <= b} and len(got) == len(
        days) * (len(days) + 1) // 2
    for r in got:
        within = set().union(*[users[d] for d in days if r.from_date <= d <= r.to_date])
        assert abs(r.users_estimate - len(within)) <= 0.05 * len(within) + 1
        both, either = users[r.from_date] & users[r.to_date], users[r.from_date] | users[r.to_date]
        assert abs(r.both_estimate - len(both)) <= 0.05 * len(either) + 1


def test_estimates_hold_beyond_the_size_of_a_summary(spark):
    day = F.explode(F.sequence(F.lit(0), F.lit(5)))
    rows = spark.range(200_000).select("id", day.alias("d")).select(
        (F.col("id") + F.col("d") * 50_000).alias("user_id"), F.date_add(F.lit("2026-03-01"), "d").alias("event_date"))
    path = tempfile.mkdtemp(prefix="summaries-")
    audience.store_daily_users(rows, path)
    for r in audience.users_of_ranges(spark.read.parquet(path)).collect():
        apart = (r.to_date - r.from_date).days
        assert math.isclose(r.users_estimate, 200_000 + 50_000 * apart, rel_tol=0.05)
        both = max(0, 200_000 - 50_000 * apart)
        assert abs(r.both_estimate - both) <= 0.05 * (400_000 - both)


def test_range_summaries_of_an_empty_log(spark):
    none = spark.createDataFrame([], "event_date date, users binary")
    assert audience.users_of_ranges(none).count() == 0


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_purchase_patterns_equal_all_subsequences(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    clean = clean_rows(spark, folder, "user_id", "device_id", "event_ts", "action").toPandas()
    clean["visitor"] = [f"u{int(u)}" if u == u and u is not None else f"d{d}" for u, d in zip(clean.user_id, clean.device_id)]
    paths, total = Counter(), 0
    for _, own in clean.sort_values(["event_ts", "log_id"]).groupby("visitor"):
        session = (own.event_ts.diff() > pd.Timedelta(minutes=30)).cumsum()
        for _, rows in own.groupby(session):
            actions = rows.action.tolist()
            if "buy" in actions:
                actions = actions[:actions.index("buy") + 1]
                paths[tuple(a for a, b in zip(actions, [None, *actions]) if a != b)] += 1
    total = sum(paths.values())
    # Count patterns of up to four actions by looking at every subsequence.
    held = Counter()
    for path, n in paths.items():
        for pattern in {(*c, "buy") for k in (1, 2, 3) for c in combinations(path[:-1], k)}:
            held[" > ".join(pattern)] += n
    rows = audience.purchase_path_patterns(spark, folder).collect()
    assert all(math.isclose(r.share, r.sessions / total) and r.sessions * 100 >= total for r in rows)
    short = {r.pattern: r.sessions for r in rows if r.pattern.count(">") <= 3}
    assert short == {p: n for p, n in held.items() if n * 100 >= total} and len(rows) == len({r.pattern for r in rows})

    def holds(path, pattern):
        rest = iter(path)
        return all(action in rest for action in pattern)

    for r in rows:
        assert r.sessions == sum(n for path, n in paths.items() if holds(path, r.pattern.split(" > ")))


def test_visitors_around_midnight(spark):
    def at(day, *time):
        return dt.datetime(2026, 3, day, *time, tzinfo=dt.timezone.utc)

    sessions = [(at(1, 23, 50), at(3, 0, 10)), (at(1, 23, 55), at(1, 23, 59, 59, 999_999)), (at(3, 5), at(3, 5)),
                (at(3, 0, 10), at(3, 0, 20))]
    got = audience.peak_visitors(spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp"))
    rows = {r.event_date.day: (r.peak_visitors, r.peak_ts.astimezone(dt.timezone.utc)) for r in got.collect()}
    assert rows == {1: (2, at(1, 23, 55)), 2: (1, at(2)), 3: (2, at(3, 0, 10))}
