"""Fill-in-the-middle texts against a plain version that works on one text at a time."""

import hashlib
import random
import re

from shoptrail.llm import fill_middle

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def _expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    return (len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h4 % 100 < 20 else (len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def _rows():
    rng = random.Random(2)
    alphabet = ["word", "É", "日", "😀", " ", "\n", "<", "P", ">", "́", "<S", "7", "_"]
    rows = [(k, "".join(rng.choices(alphabet, k=rng.randint(0, 80)))) for k in range(400)]
    return rows + [(1000, None), (1001, ""), (1002, "a <P> b"), (-5, "<M>"), (1003, "long é text, " * 3000), (1004, "x" * 50000)]


def test_digests_equal_plain_version(spark, monkeypatch):
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, form string").repartition(5)
    expected = {k: (*(e := _expected(k, t))[:4], digest(e[4]), digest(t or "")) for k, t in rows}
    for size in (1 << 16, 5):  # pieces of five bytes end within characters
        monkeypatch.setattr(fill_middle, "PIECE_BYTES", size)
        some = docs if size > 5 else docs.filter("length(text) < 100 or text is null")
        found = {r.doc_id: tuple(r)[1:] for r in fill_middle.digests(some).collect()}
        assert found == {k: v for k, v in expected.items() if k in found} and len(found) == some.count()


def test_outputs_restore(spark):
    texts = dict(_rows())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = fill_middle.rearrange(docs).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert r.output == _expected(r.doc_id, texts[r.doc_id])[4]
        assert fill_middle.restore(r.output, r.form) == (texts[r.doc_id] or "")


def test_equal_rows_each_give_a_row(spark):
    docs = spark.createDataFrame([(1, "one two three")] * 5 + [(None, "one")] * 2 + [(1, "other")], "doc_id long, text string").coalesce(1)
    assert fill_middle.digests(docs).groupBy("doc_id", "n").count().orderBy("doc_id", "n").collect() == [(None, 1, 2), (1, 1, 1), (1, 5, 5)]
    assert fill_middle.rearrange(docs).count() == 8
    assert fill_middle.digests(docs.limit(0)).count() == 0
