"""Products after a search, units taken out of carts and looks before a purchase, against plain loops over built sessions."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from shoptrail.operators import sessions

START = datetime(2026, 2, 1, 23, 50)


@pytest.fixture(scope="module")
def events():
    """Made-up events with equal times, repeats and sessions that last hours."""
    rng = random.Random(11)
    rows = []
    for _ in range(1500):
        kind = rng.choice(["search", "page_view", "purchase", "add_to_cart", "remove_from_cart"])
        at = START + timedelta(seconds=rng.choice([0, 20, 59, 60, 61, 3000]) + 60 * rng.randint(0, 40))
        product = None if kind == "search" or rng.random() < 0.05 else f"p{rng.randint(0, 3)}"
        rows.append((f"s{rng.randint(0, 25)}", at, kind, product, rng.choice([None, 0, 1, 2, 5]), 2.0 if kind == "purchase" else None, rng.choice([" Red", "red ", "blue", " ", None]) if kind == "search" else None))
    return rows + rows[:50]


@pytest.fixture(scope="module")
def silver(spark, events):
    schema = "session_id string, event_ts timestamp, event_type string, product_id string, quantity int, revenue double, search_query string"
    return spark.createDataFrame(events, schema)


def test_products_after_search(silver, events):
    expected = defaultdict(lambda: [set(), 0, 0, None])
    for session, at, kind, product, _, revenue, _ in events:
        if kind not in ("page_view", "purchase") or product is None:
            continue
        earlier = [(t, q.strip().lower()) for s, t, k, _, _, _, q in events if s == session and k == "search" and q and q.strip() and t < at]
        for term in {q for t, q in earlier if t == max(earlier)[0]}:
            row = expected[term, product]
            row[0].add(session)
            row[1 if kind == "page_view" else 2] += 1
            row[3] = (row[3] or 0) + revenue if revenue is not None else row[3]
    found = {(r.term, r.product_id): (r.sessions, r.views, r.purchases, r.revenue) for r in sessions.products_after_search(silver).collect()}
    assert found == {k: (len(s), *rest) for k, (s, *rest) in expected.items()}


def test_product_return_rate(silver, events):
    groups = defaultdict(list)
    for session, at, kind, product, quantity, _, _ in events:
        if kind in ("add_to_cart", "remove_from_cart") and product and quantity is not None:
            groups[session, product].append((at, kind == "remove_from_cart", quantity))
    expected = defaultdict(lambda: [0, 0])
    for (_, product), moves in groups.items():
        held = removed = 0
        for _, out, quantity in sorted(moves):
            taken = min(quantity, held) if out else -quantity
            held, removed = held - taken, removed + max(taken, 0)
        adds = [(at, q) for at, out, q in moves if not out]
        if adds:
            day = min(adds)[0].date()
            week = expected[product, day - timedelta(days=day.weekday())]
            week[0] += sum(q for _, q in adds)
            week[1] += removed
    found = {(r.product_id, r.week): [r.added_units, r.removed_units] for r in sessions.product_return_rate(silver).collect()}
    assert found == dict(expected)


def test_purchase_consideration(spark):
    # made-up looks and purchases over six days, with equal times, repeats and users without a name
    rng, rows = random.Random(5), []
    for _ in range(900):
        at = START + timedelta(hours=rng.randint(0, 140), minutes=rng.choice([0, 9, 10]))
        kind = rng.choice(["page_view"] * 4 + ["purchase", "search"])
        rows.append((rng.choice(["a", "b", "B", " ", ""]), f"s{rng.randint(0, 9)}", rng.choice([at, at, at, None]), kind, rng.choice(["p0", "p1", "p2", None])))
    rows += rows[:60]
    expected = defaultdict(list)
    for user, product in {(r[0], r[4]) for r in rows if r[0].strip() and r[4]}:
        own = [r for r in rows if (r[0], r[4]) == (user, product) and r[2]]
        earlier = datetime.min
        for moment in sorted({r[2] for r in own if r[3] == "purchase"}):
            seen = [r for r in own if r[3] == "page_view" and earlier < r[2] <= moment]
            expected[product].append((len({r[1] for r in seen}), (moment - min(r[2] for r in seen)).total_seconds() / 3600) if seen else None)
            earlier = moment
    silver = spark.createDataFrame(rows, "user_id string, session_id string, event_ts timestamp, event_type string, product_id string")
    found = {r.product_id: tuple(r)[1:] for r in sessions.purchase_consideration(silver).collect()}
    assert set(found) == set(expected)
    for product, moments in expected.items():
        viewed = [m for m in moments if m]
        assert found[product] == pytest.approx((len(moments), len(viewed), *(sum(x) / len(viewed) for x in zip(*viewed))))
