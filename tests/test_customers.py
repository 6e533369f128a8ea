"""Visits, customers, searches behind purchases, baskets and clusters on small made-up histories."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clickfold.operators import attribution, clusters, cross_selling, customers, hot_keys, sessions

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def moment(minutes):
    return START + dt.timedelta(minutes=minutes)


def visit_stage(events):
    best = 1
    for when, action in events:
        if action == "view":
            best = max(best, 2)
        if action == "add" and any(a == "view" and t <= when for t, a in events):
            best = max(best, 3)
            if any(a == "checkout" and t >= when for t, a in events):
                best = 4
    return best


def test_sessions_of_random_histories(spark):
    rng = random.Random(1)
    histories = {}
    for user in range(60):
        now, events = 0, []
        for _ in range(rng.choice([1, 5, 40])):
            now += rng.choice([0, 1, 2, 7, 30, 30, 31, 90])
            events.append((now, rng.choice(["view", "add", "checkout", "search", "remove", None])))
        histories[f"u{user}"] = events
    expected = []
    for user, events in histories.items():
        visits = []
        for event in events:
            if not visits or event[0] - visits[-1][-1][0] > 30:
                visits.append([])
            visits[-1].append(event)
        expected += [(user, v[0][0], v[-1][0], len(v), sum(a == "search" for _, a in v), visit_stage(v)) for v in visits]
    rows = [(u, moment(m), a) for u, events in histories.items() for m, a in events]
    frame = spark.createDataFrame(rows, "user_id string, root_tstamp timestamp, action string").repartition(5)
    found = sessions.user_sessions(frame).withColumns({
        c: F.round((F.unix_micros(c) / 1_000_000 - START.timestamp()) / 60).cast("int") for c in ("session_start", "session_end")})
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert {row[5] for row in expected} == {1, 2, 3, 4}


@pytest.mark.parametrize("task_rows", [hot_keys.TASK_ROWS, 50])
def test_chains_and_shared_phones(spark, monkeypatch, task_rows):
    monkeypatch.setattr(hot_keys, "TASK_ROWS", task_rows)  # few rows are enough to make a key hot
    chain = [(f"c{i:03}", f" Mail{i // 2}@x.example" if i % 2 else f"mail{i // 2}@X.example ", f"({(i + 1) // 2}) 55") for i in range(150)]
    shared = [(f"s{i:04}", None, "09-11" if i % 2 else "0911") for i in range(2000)]
    alone = [("z1", "", "none"), ("z2", " ", None), ("z3", None, "none"), (None, "mail1@x.example", "0911")]
    found = {r["user_id"]: (r["customer_id"], r["accounts"]) for r in customers.unify_customers(customers.contacts(
        spark.createDataFrame(chain + shared + alone + chain, "user_id string, email string, phone string"),
        spark.createDataFrame([("d1", None, "0911")], "id string, email string, phone string"))).collect()}
    assert found == ({u: ("c000", 150) for u, *_ in chain} | {u: ("d1", 2001) for u, *_ in shared} | {"d1": ("d1", 2001)}
                     | {u: (u, 1) for u in ("z1", "z2", "z3")})


def test_latest_fitting_search(spark):
    rng = random.Random(3)
    days = [rng.randint(0, 20 * 1440) for _ in range(40)]
    searches = [(f"s{i:03}", rng.choice(["a", "b", None]), moment(rng.choice(days)), rng.choice(["all", None, "x", "y"]), rng.choice(["all", "c"]),
                 rng.choice(["all", "f"]), rng.choice([None, 10, 20, 50])) for i in range(300)]
    purchases = [(f"p{i:03}", rng.choice(["a", "b", None]), i, rng.choice(["x", "y", None]), rng.choice(["c", "d"]), "f",
                  rng.choice([None, Decimal("10.00"), Decimal("10.01"), Decimal("60.00")]), moment(rng.choice(days)), "checkout") for i in range(200)]

    def fits(s, p):
        return (s[1] is not None and s[1] == p[1] and dt.timedelta(0) < p[7] - s[2] <= dt.timedelta(days=7)
                and all(a in (None, "all") or a == b for a, b in zip(s[3:6], p[3:6]))
                and (s[6] is None or p[6] is not None and s[6] >= p[6]))

    expected = {p[0]: max(((s[2], s[0]) for s in searches if fits(s, p)), default=(None, None))[1] for p in purchases}
    fact = spark.createDataFrame(purchases + purchases[:9], "root_id_event string, user_id string, product_id long, brand_name string, "
                                 "category string, gender string, price decimal(10,2), root_tstamp timestamp, action string")
    logged = spark.createDataFrame(searches, "root_id_search string, user_id string, root_tstamp timestamp, brand string, "
                                   "category string, gender string, max_price int")
    found = attribution.attribute_purchases(fact, logged).collect()
    assert len(found) == 200 and {r["root_id_event"]: r["root_id_search"] for r in found} == expected
    assert sum(v is not None for v in expected.values()) > 50


@pytest.mark.parametrize("block", [1000, 3])
def test_large_baskets_count_in_full(spark, block):
    rng = random.Random(4)
    baskets = {(f"u{i}", dt.date(2024, 1, 1 + i % 9)): set(rng.sample(range(30), rng.choice([1, 2, 5, 25]))) for i in range(40)}
    rows = [(user, day, p, "checkout") for (user, day), held in baskets.items() for p in held]
    rows += rows[:50] + [(None, dt.date(2024, 1, 1), 1, "checkout"), ("u1", dt.date(2024, 1, 2), 99, "view")]
    shared, held = Counter(), Counter(p for b in baskets.values() for p in b)
    for b in baskets.values():
        shared.update((p, q) for p in b for q in b if p != q)
    partners = defaultdict(list)
    for (p, q), n in shared.items():
        partners[p].append((-n, q))
    expected = {(p, q, place, -n, held[p]) for p, found in partners.items() for place, (n, q) in enumerate(sorted(found)[:4], 1)}
    fact = spark.createDataFrame(rows, "user_id string, interaction_date date, product_id long, action string")
    found = cross_selling.bought_together(fact, partners=4, block=block).collect()
    assert {tuple(r)[:5] for r in found} == expected and len(found) == len(expected)
    assert all(r["share"] == r["shared_baskets"] / r["baskets"] for r in found)


def test_clusters_of_a_stored_model(spark, tmp_path):
    rng = random.Random(5)
    groups = [(2, 20, 500), (40, 3000, 5), (3, 9000, 300)]
    rows = [(f"u{i}", max(1, int(o * rng.uniform(0.9, 1.1))), Decimal(int(r * rng.uniform(0.9, 1.1))), int(d * rng.uniform(0.9, 1.1)))
            for i, (o, r, d) in enumerate(groups * 30)]
    buyers = spark.createDataFrame(rows + [("twin", *rows[0][1:])], "user_id string, orders long, revenue decimal(20,2), recency_days int")
    clusters.fit_segments(buyers, clusters=3).save(str(tmp_path / "model"))
    found = {r["user_id"]: r["cluster"] for r in clusters.assign_segments(buyers, PipelineModel.load(str(tmp_path / "model"))).collect()}
    assert [len({found[f"u{i}"] for i in range(g, 90, 3)}) for g in range(3)] == [1, 1, 1]
    assert len(set(found.values())) == 3 and found["twin"] == found["u0"]
