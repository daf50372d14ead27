"""Removal of repeated passages against a plain search for equal windows."""

import random
import re

from shoptrail.llm import repeated_passages
from shoptrail.llm.repeated_passages import SuffixAutomaton

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows, window):
    """By doc_id: words, removed words and kept text, from a dictionary of all windows in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        covered = set()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            if run in seen:
                covered |= set(range(k, k + window))
            seen.add(run)
        out[doc_id] = (len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered))
    return out


def _texts(rng, n, vocabulary=3000):
    words = [f"w{k}" for k in range(vocabulary)] + ["É", "日本", "a b"]
    shared = [[rng.choice(words) for _ in range(size)] for size in (6, 19, 20, 21, 60, 300)]
    rows = []
    for k in range(n):
        parts = []
        for _ in range(rng.randint(0, 4)):
            parts += [rng.choice(words) for _ in range(rng.randint(0, 40))]
            passage = rng.choice(shared)
            parts += passage[rng.randint(0, 3) : len(passage) - rng.randint(0, 3)]
        rows.append((k * 7 - 50, rng.choice([" ", "\n", " \t"]).join(parts)))
    return rows


def _found(spark, rows, window=20):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, anchor int")
    return {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeated_passages.remove_repeats(docs, window).collect()}


def test_equals_plain_search(spark):
    rng = random.Random(3)
    rows = _texts(rng, 300) + [(9000, None), (9001, ""), (9002, "x " * 500), (9003, "x " * 500), (9004, "p q " * 30 + "r"), (9005, "X " * 19)]
    assert _found(spark, rows) == _expected(rows, 20)
    assert _found(spark, rows, 5) == _expected(rows, 5)


def test_common_phrases_in_many_contexts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", 5)
    monkeypatch.setattr(repeated_passages, "MOST_SENT", 0)
    rng = random.Random(5)
    rows = _texts(rng, 300)
    assert _found(spark, rows) == _expected(rows, 20)


def test_equal_rows_and_empty_table(spark):
    text = " ".join(f"v{k}" for k in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, "short")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect())
    assert found == [(0, 30, 0), (1, 1, 0), (1, 30, 30), (1, 30, 30)]
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_matching_statistics():
    rng = random.Random(1)
    for _ in range(200):
        known = SuffixAutomaton()
        passages = [[rng.choice("abc") for _ in range(rng.randint(0, 12))] for _ in range(4)]
        for passage in passages:
            known.add(passage)
        text = [rng.choice("abcd") for _ in range(20)]
        runs = {"".join(p[i:j]) for p in passages for i in range(len(p)) for j in range(i, len(p) + 1)}
        longest = [max(n for n in range(end + 1) if n == 0 or "".join(text[end - n : end]) in runs) for end in range(1, 21)]
        assert list(known.matches(text)) == longest


def test_copies_around_a_common_phrase_are_taken_apart_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_ANCHOR", 5)
    take_apart, made = repeated_passages._single_windows, []
    monkeypatch.setattr(repeated_passages, "_single_windows", lambda *args: made.append(take_apart(*args)) or made[-1])
    rng = random.Random(5)
    around = lambda: [f"w{rng.randint(0, 3000)}" for _ in range(30)]
    texts = [" ".join([*around(), *(f"common{k}" for k in range(12)), *around()]) for _ in range(12)]
    for copies in (1, 4):
        rows = list(enumerate(texts * copies))
        assert _found(spark, rows) == _expected(rows, 20)
    assert made[0].count() == made[1].count() > 0
