"""Order-dependent and graph operators against brute-force Python versions."""

import datetime
import random
from collections import defaultdict

from pyspark.sql import functions as F

from shoptrail.operators import graph
from shoptrail.operators.ordered import consecutive_pair_counts, gap_session_fragments, time_bucket

BASE = datetime.datetime(2026, 2, 5, 0, 0)


def _events(seed=7, n=3000):
    """Made-up rows: one hot group spanning many buckets, many small groups, ties."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.4 else f"g{rnd.randrange(60)}"
        ts = BASE + datetime.timedelta(seconds=rnd.randrange(0, 6 * 3600))
        rows.append((g, ts, i, rnd.choice(["a", "b", "c", None])))
    return rows


def test_consecutive_pair_counts_match_sorted_groups(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "g string, ts timestamp, seq long, v string")
    got = consecutive_pair_counts(df, ["g"], ["ts", "seq"], "v", time_bucket(F.col("ts"), 600))
    by_group = defaultdict(list)
    for g, ts, seq, v in rows:
        by_group[g].append((ts, seq, v))
    want = defaultdict(int)
    for items in by_group.values():
        items.sort(key=lambda x: (x[0], x[1]))
        for i in range(1, len(items)):
            want[(items[i - 1][2], items[i][2])] += 1
    assert {(r.prev_v, r.v): r.pairs for r in got.collect()} == dict(want)


def test_gap_sessions_match_a_sequential_scan(spark):
    rows = _events(n=4000)
    df = spark.createDataFrame(rows, "g string, ts timestamp, seq long, v string")
    gap = 5 * 60 * 1_000_000
    got = gap_session_fragments(
        df, ["g"], "ts", gap, time_bucket(F.col("ts"), 900),
        {"events": F.count(F.lit(1)), "a_rows": F.count_if(F.col("v") == "a")},
    )
    got = {(r.g, r.session_seq): (r.session_start, r.session_end, r.events, r.a_rows) for r in got.collect()}
    want = {}
    by_group = defaultdict(list)
    for g, ts, seq, v in rows:
        by_group[g].append((ts, v))
    for g, items in by_group.items():
        items.sort(key=lambda x: x[0])
        n = 0
        for i, (ts, v) in enumerate(items):
            if i == 0 or (ts - items[i - 1][0]).total_seconds() * 1_000_000 > gap:
                n += 1
                want[(g, n)] = [ts, ts, 0, 0]
            cur = want[(g, n)]
            cur[1] = ts
            cur[2] += 1
            cur[3] += 1 if v == "a" else 0
    assert got == {k: tuple(v) for k, v in want.items()}


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = defaultdict(list)
    for u, s in pairs:
        find(u)
        by_session[s].append(u)
    for users in by_session.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    return {u: (min(ms), len(ms)) for ms in members.values() for u in ms}


def test_identity_clusters_match_union_find(spark):
    rnd = random.Random(3)
    # A long chain u0-u1-...-u30 through shared sessions, plus noise.
    pairs = [(f"u{i:02d}", f"c{i}") for i in range(30)] + [(f"u{i + 1:02d}", f"c{i}") for i in range(30)]
    pairs += [(f"v{rnd.randrange(200)}", f"s{rnd.randrange(400)}") for _ in range(600)]
    pairs += [("", "s_empty"), (" ", "s_empty"), ("U_1", "solo")]
    df = spark.createDataFrame(pairs, "user_id string, session_id string")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in graph.identity_clusters(df).collect()}
    assert got == _components(pairs)


def test_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0)]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.score for r in graph.pagerank(n_df, e_df).collect()}
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    score = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        dangling = sum(score[n] for n in nodes if out[n] == 0)
        nxt = {n: 0.15 / len(nodes) + 0.85 * dangling / len(nodes) for n in nodes}
        for s, d, w in edges:
            nxt[d] += 0.85 * score[s] * w / out[s]
        score = nxt
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for n in nodes:
        assert abs(got[n] - score[n]) < 1e-8


def test_pair_sessions_split_hot_sessions_exactly(spark):
    from itertools import combinations

    from shoptrail.operators.graph import _pair_sessions

    rnd = random.Random(4)
    # Made-up sessions: one crawler-like session over 300 products, many small ones.
    items = {("hot", f"p{i:03d}") for i in range(300)}
    items |= {(f"s{rnd.randrange(200)}", f"p{rnd.randrange(300):03d}") for _ in range(900)}
    df = spark.createDataFrame(sorted(items), "session_id string, product_id string")
    got = {(r.product_a, r.product_b): r.sessions for r in _pair_sessions(df, block=16).collect()}
    by_session = defaultdict(set)
    for s, p in items:
        by_session[s].add(p)
    want = defaultdict(int)
    for products in by_session.values():
        for a, b in combinations(sorted(products), 2):
            want[(a, b)] += 1
    assert got == dict(want)
