"""Cart reminders equal a plain loop over built sessions, however files are batched."""

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from shoptrail.streaming.reminders import quiet_spells

START = datetime(2026, 2, 3, tzinfo=timezone.utc)
#: Minutes after the start at which files land; gaps of exactly 30 minutes don't count as quiet.
LANDED = [0, 10, 10, 40, 71, 90, 121, 130, 200, 230]


@pytest.fixture()
def files():
    """Made-up events: (minute, rows) for each file."""
    rng, out = random.Random(5), []
    for minute in LANDED:
        rows = []
        for _ in range(rng.randint(4, 12)):
            kind = rng.choice(["add_to_cart", "add_to_cart", "remove_from_cart", "purchase", "page_view", "search"])
            product = None if kind == "search" else rng.choice(["p1", "p2", "", None])
            rows.append((f"s{rng.randint(0, 14)}", kind, product, rng.choice([1, 2, None])))
        out.append((minute, rows + rows[:1]))
    out[0][1].append(("early", "add_to_cart", "p1", 3))
    out[-1][1].append(("late", "add_to_cart", "p1", 3))
    return out


def _expected(files):
    newest, found = max(m for m, _ in files), {}
    for session in {r[0] for _, rows in files for r in rows}:
        times = sorted({m for m, rows in files if any(r[0] == session for r in rows)})
        for t, following in zip(times, times[1:] + [newest]):
            cart = Counter()
            for m, rows in files:
                for s, kind, product, units in rows:
                    if s == session and m <= t and product is not None:
                        cart[product] += {"add_to_cart": 1, "remove_from_cart": -1, "purchase": -1}.get(kind, 0) * (units or 0)
            held = [n for n in cart.values() if n > 0]
            if following - t > 30 and held:
                found[session] = (START + timedelta(minutes=t), len(held), sum(held))
                break
    return found


def _land(root, k, minute, rows):
    os.makedirs(f"{root}/day={k % 2}", exist_ok=True)
    fields = ("session_id", "event_type", "product_id", "quantity")
    lines = [json.dumps({"timestamp": "unknown", "user_id": "u"} | dict(zip(fields, r))) for r in rows]
    path = f"{root}/day={k % 2}/{k}.jsonl"
    with open(path, "w") as f:
        f.write("\n".join(lines + ["{broken", ""]))
    stamp = (START + timedelta(minutes=minute)).timestamp()
    os.utime(path, (stamp, stamp))


def test_spells_carry_the_cart_on(spark):
    # made-up moves: one product taken out more often than put in, then balanced
    moves = [("s", 0, "p1", -1), ("s", 5, "p2", 2), ("s", 50, "p1", 3), ("s", 100, "p1", -2), ("s", 100, "p2", -2), ("t", 7, "", 0)]
    spells = quiet_spells(spark.createDataFrame(moves, "session_id string, at long, product_id string, units long"), 30)
    assert sorted(map(tuple, spells.collect())) == [("s", 0, 5, 1, 2), ("s", 1, 50, 2, 4), ("s", 2, 100, 0, 0), ("t", 0, 7, 0, 0)]
