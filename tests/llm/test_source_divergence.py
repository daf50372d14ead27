"""Divergence of sources against a plain loop over all terms."""

import random
import re
from collections import Counter, defaultdict

from shoptrail.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UNIT = 1_000_000_000


def _expected(rows, most_terms=200):
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        share = lambda c: {t: 1 + UNIT * (c[t] + 1) // (sum(c[x] for x in kept) + len(kept)) for t in kept}
        p, every = share(own), share(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        pairs = []
        for (other_lang, other), c in counts.items():
            if other_lang == lang and other != source:
                q = share(c)
                pairs.append((other, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)))
        terms = [(t, (p[t] - every[t]) ** 2 // every[t]) for t in kept if own[t] and p[t] > every[t]]
        for part, items, most in (("pair", pairs, None), ("term", terms, most_terms)):
            items = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            out += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(items)]
    return sorted(out)


def _rows(seed=7, n=600):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("red", "Été", "BLUE", "日本", "x") for b in ("", "a", "bc", "ÉÀ", "zz", "q")]
    rows = [(rng.choice(["en", "de"]), f"s{(s := rng.randint(0, 9))}", " ".join(rng.choices(words[s : s + 12], k=rng.randint(0, 15))) + "1a,b") for _ in range(n)]
    return rows + [(None, None, None), ("fr", "only", "seul ici"), ("fr", None, ""), ("en", "empty", None), ("en", "é", "red")]


def _found(spark, rows, **blocks):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    return sorted(tuple(r) for r in source_divergence.divergences(docs, **blocks).collect())


def test_equals_plain_loop(spark):
    assert _found(spark, _rows()) == _expected(_rows())


def test_blocks_add_up(spark):
    """Sources and terms spread over several blocks give the same sums."""
    assert _found(spark, _rows(8, 300), block_terms=4, block_sources=3) == _expected(_rows(8, 300))


def test_empty_table(spark):
    assert _found(spark, _rows()[:0]) == []
