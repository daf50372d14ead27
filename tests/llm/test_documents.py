"""Corpus operators on small built documents, against plain Python versions."""

import hashlib
import random
import re

import pandas as pd
import pytest

from shoptrail.llm import decontamination, jaccard_join, language, main_text, mixing, perplexity, quality_outliers, secret_scan, toxicity, web_archive

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made-up prose in two made-up languages, with odd rows
ODD = [None, "", " \n\t", "x", "A a b 😀 é", "the " * 3000]


def _prose(k, words, n=60):
    return " ".join(words[(k * 7 + i * i + i * k) % len(words)] + ("." if i % 9 == 8 else "") for i in range(n))


ONE = "the house was near old river and many people walked there every morning with their small dogs".split()
TWO = "der hund lief schnell über grüne wiesen während kinder spielten bei schönem wetter im garten".split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, _prose(k, ONE if k % 2 else TWO), "en" if k % 2 else "de", f"s{k % 3}", 1) for k in range(60)]
    rows += [(100 + k, t, None, None, None) for k, t in enumerate(ODD)] + [(None, "the house", "en", None, 2), rows[0], rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")


def test_languages(spark, docs):
    model = language.fit(docs, passes=5)
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[k].lang_pred == ("en" if k % 2 else "de") for k in range(60))
    assert (found[100].lang_pred, found[101].score) == ("und", 0.0)
    assert language.predict(docs, language.fit(docs.limit(0))).filter("lang_pred != 'und'").count() == 0


def test_toxicity_generalises_and_survives_missing_labels(spark, docs):
    # made-up insults: any word that starts with "grump"
    rows = [(k, _prose(k, ONE) + (f" grump{'abcdefg'[k % 7]}{k % 5}" if k % 4 == 0 else "")) for k in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) toxic")
    model = toxicity.fit(texts.filter("doc_id < 300"), labels, epochs=40)
    assert texts.filter("doc_id >= 300").count() == sum((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score(texts.filter("doc_id >= 300"), model).collect())
    assert toxicity.fit(docs, labels.limit(0)) is None
    assert toxicity.score(docs, None).count() == docs.count()


def test_toxicity_knows_many_equally_frequent_insults(spark):
    # made-up insults: 160 random words of nine letters
    rng = random.Random(4)
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(160)]
    rows = [(k, _prose(k, ONE, 20) + (f" {insults[k // 2 % 160]}" if k % 2 else "")) for k in range(3520)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(texts.filter("doc_id < 3200"), texts.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"))
    scores = toxicity.score(texts.filter("doc_id >= 3200"), model).collect()
    assert len(scores) == 320 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores)


def test_toxicity_learns_terms_that_tell_nothing_alone(spark):
    # made-up names: a text is toxic when exactly one of the two occurs
    rng = random.Random(2)
    rows = []
    for k in range(2400):
        named = [w for w in ("anna", "bert") if rng.random() < 0.5]
        rows.append((k, " ".join([*(f"w{rng.randrange(300)}" for _ in range(15)), *named]), int(len(named) == 1)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(texts.filter("doc_id < 2000"), texts.select("doc_id", "toxic"))
    right = [(r.score >= 0.5) == rows[r.doc_id][2] for r in toxicity.score(texts.filter("doc_id >= 2000"), model).collect()]
    assert len(right) == 400 and sum(right) >= 390


def test_mixture_takes_what_it_plans(spark, docs):
    taken = mixing.words_taken(docs, block_words=4).toPandas()
    assert len(taken) == docs.count() and (taken["taken"] <= 3 * taken["size"]).all()
    near = taken.groupby(["source_size", "target"])["taken"].sum().reset_index()
    assert ((near["taken"] - near["target"]).abs() <= 8 + 0.02 * near["target"]).all()
    parts = mixing.mixture(docs, block_words=4).toPandas()
    assert parts["text"].str.findall(WORD).str.len().sum() == taken["taken"].sum()
    assert mixing.words_taken(docs.limit(0)).count() == 0 and mixing.mixture(docs.limit(0)).count() == 0


def test_secrets_equal_plain_search(spark):
    # made-up credentials
    key = "0123456789abcdef" * 2
    texts = ["é token = 'abcd1234' x", f"{key} AKIAABCDEFGHIJKL\nPASSWD:  short", "token: token: abcdefgh", "ſecret=abcdefgh", f"api_key={key}", None, ""]
    assert [secret_scan.find_secrets(t) for t in texts] == [
        [(2, 19, "assign")], [(0, 32, "hex"), (33, 49, "access")], [], [], [(0, 40, "assign"), (8, 40, "hex")], [], [],
    ]
    rows = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = {r.doc_id: r for r in secret_scan.redact(rows).collect()}
    assert clean[0].text == "é [assign]' x" and clean[4].text == "[assign]" and clean[5].text is None and clean[0].spans == "kept"


def test_many_secrets_in_one_text_keep_their_places():
    # made-up tokens after letters of two and four bytes
    text = "é😀 token=abcdefgh1 " * 50_000
    found = secret_scan.find_secrets(text)
    assert [x[:2] for x in found] == [m.span() for m in re.finditer("token=[a-z0-9]+", text)]


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><ul><li><a>Menu</a></ul></nav><div class="ad">Buy, now.</div><article><h1>Head</h1>
    <p><b>One &amp; two,   three.<br><p>Four five, six.</p><script>var x="</p>"</script></article><div id="comments"><p>Nice, really nice.</p></div><footer>&copy; x</footer></body></html>"""
    assert main_text.main_text(page) == "Head\n\nOne & two, three.\n\nFour five, six."
    assert [main_text.main_text(x) for x in (None, "", "<nav>a</nav>")] == ["", "", ""]


def _linked(rows, width, percent):
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if (w := WORD.findall((t or "").lower())) else set() for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return sorted((i, len(s), min(rows[k][0] for k in range(len(rows)) if group[k] == g)) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similarity_join_equals_brute_force(spark, width, percent):
    base = _prose(3, [f"w{i}" for i in range(80)], 70).split()
    rows = [(k, " ".join(base[:k] + ["new"] * (k % 3) + base[k + k % 2 :])) for k in range(40)]
    rows += [(50, None), (51, ""), (52, "one"), (53, "ONE"), (54, "one two"), (55, rows[3][1]), (56, "the " * 500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.link_documents(frame, width, percent).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == _linked(rows, width, percent)
    kept = jaccard_join.keep_one(frame.union(frame.filter("doc_id = 0")), width, percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in _linked(rows, width, percent)})
    assert jaccard_join.link_documents(frame.limit(0), width, percent).count() == 0


def test_perplexity_keeps_what_reads_like_trusted_text(spark, docs):
    junk = spark.createDataFrame([(900, "%%$ #QX|| ZZ@@ " * 9, "en", None, 0)], docs.schema)
    trusted = docs.filter("doc_id < 60").select("doc_id")
    kept = perplexity.keep_fluent(docs.union(junk), trusted, quantile=1.0)
    assert kept.columns == docs.columns and kept.filter("doc_id = 900").count() == 0 and kept.filter("doc_id < 60").count() == 62
    assert perplexity.keep_fluent(docs, trusted.limit(0)).count() == docs.count()


def test_short_trusted_texts_set_no_limit_for_long_ones(spark):
    rows = [("en", True, 900, 5.0)] * 40 + [("en", True, 12, 13.0), ("en", False, 900, 9.0), ("en", False, 12, 9.0), ("xx", False, 900, 9.0), ("en", False, None, None)]
    scored = spark.createDataFrame(rows, "lang string, _trusted boolean, _length int, _perplexity double")
    found = perplexity.judge(scored).filter("not _trusted").select("lang", "_length", "_kept").collect()
    assert sorted(map(str, map(tuple, found))) == ["('en', 12, True)", "('en', 900, False)", "('en', None, True)", "('xx', 900, False)"]


def test_quality_counts_equal_plain_counts(spark, docs):
    repeats = _prose(1, ONE, 12)
    more = spark.createDataFrame([(901, f"{repeats}\n{repeats}\n\n \n# $ {repeats}", "en", "s1", 0)], docs.schema)
    for row in quality_outliers.verdicts(docs.union(more)).join(docs.union(more).select("doc_id", "text").distinct(), "doc_id").collect():
        text = row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 999 else set(range(len(words)))
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_leaks_are_found_and_clean_documents_stay(spark, docs):
    item = _prose(5, [f"q{i}" for i in range(50)], 30)
    edited = item.replace(item.split()[20], "other", 1)
    leaky = spark.createDataFrame([(902, f"{_prose(1, ONE)} {item} {_prose(2, ONE)}", "en", None, 0), (903, edited.upper(), None, None, 0)], docs.schema)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "the")], "item_id long, text string")
    found = decontamination.find_leaks(docs.union(leaky), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(902, 1), (903, 1)} and max(r.similarity for r in found) == 1.0
    assert decontamination.remove_leaked(docs.union(leaky), benchmark).count() == docs.count()
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_every_edited_copy_of_an_item_is_found():
    # made-up items and documents; up to two words in the middle of an item are replaced, left out or added
    rng, missed, edited = random.Random(3), [], 0
    for k in range(600):
        item = [f"q{rng.randrange(5000)}" for _ in range(rng.randrange(50, 60))]
        copy = list(item)
        for _ in range(rng.randrange(1, 3)):
            at = rng.randrange(20, len(copy) - 20)
            copy[at : at + rng.randrange(2)] = rng.choice([[], ["new"], ["new"]])
        runs = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        if len(runs(item) & runs(copy)) >= 0.8 * len(runs(item)):
            edited += 1
            index = decontamination.build_index(pd.DataFrame({"item_id": [k], "text": [" ".join(item)]}))
            if k not in index.search(" ".join([_prose(k, ONE), *copy, _prose(k, TWO)]), 0.8):
                missed.append(k)
    assert edited > 300 and not missed


def test_archive_round_trip(spark, scratch):
    long, rows = "é" * 600, []
    rows = [(1, "http://a", long), (2, None, long), (3, "http://b\r\nX: y", "short"), (4, "u", "short"), (5, "u", None)]
    records = web_archive.to_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    web_archive.write_archive(records, f"{scratch}/archive")
    back = web_archive.read_archive(spark, f"{scratch}/archive")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, records.select("headers", "digest", "payload").collect()))
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    heads = {bytes(r.headers).decode().split("page:")[1][0]: bytes(r.headers).decode() for r in back.collect()}
    assert "WARC-Type: revisit" in heads["1"] and "Refers-To: <urn:page:2>" in heads["1"] and "WARC-Type: response" in heads["2"]
    assert hashlib.sha1(b"short").hexdigest() in heads["3"] and "\r\nX: y" not in heads["3"]
