"""Main text of unusual pages, headers of archived pages, and mixtures of small sources."""

import pytest

from shoptrail.llm import main_text, mixing, web_archive

PROSE = "<p>This paragraph is long enough to read like prose, with commas, and it ends here. So does this one.</p>"


def test_path_ratios_choose_the_text():
    page = f"<body><nav><li>Home</li></nav><article><h1>Title</h1>{PROSE}<section class='share-prices'>{PROSE}</section><div class='share'>Send</div></article><footer>Imprint</footer>"
    text = main_text.main_text(page)
    assert text.startswith("Title\n\nThis") and text.count("long enough") == 2 and "Send" not in text and "Home" not in text
    assert "Imprint" in main_text.main_text(page, threshold=0)


@pytest.mark.parametrize("html, text", [("a<![foo[x]]>b", "ab"), ("<p>a<![CDATA[x]]>b", "ab"), ("<p>x", "x"), ("<script>x", ""), ("&eacute;&#33; <b>y", "é! y"), (None, "")])
def test_broken_markup(html, text):
    assert main_text.main_text(html) == text


def test_unclosed_declaration_and_deep_pages():
    assert main_text.main_text("<p>x <![ bad").startswith("x")
    assert main_text.main_text("<div>x" * 100_000).count("x") == 100_000


def test_headers_of_archived_pages(spark, scratch):
    html = "same payload " * 100
    rows = [(1, "http://a WARC-Refers-To: <urn:page:77>", html), (2, "http://b\nWARC-Type: x", html), (3, None, None)]
    web_archive.write_archive(web_archive.to_records(spark.createDataFrame(rows, "page_id long, url string, html string"), "2024-05-06T07:08:09Z"), f"{scratch}/archive")
    value = web_archive.header_value
    found = web_archive.read_archive(spark, f"{scratch}/archive").select(
        value("WARC-Record-ID").alias("id"), value("WARC-Type").alias("type"), value("WARC-Date").alias("date"), value("WARC-Refers-To").alias("refers"), value("WARC-Profile").alias("profile")
    )
    by_id = {r.id: tuple(r)[1:] for r in found.collect()}
    date = "2024-05-06T07:08:09Z"
    assert by_id == {
        "<urn:page:1>": ("revisit", date, "<urn:page:2>", web_archive.SAME_PAYLOAD), "<urn:page:2>": ("response", date, None, None), "<urn:page:3>": ("response", date, None, None),
    }


def test_small_sources_come_near_their_targets(spark):
    sizes = [1, 7, 60, 129, 150, 200, 5000]
    rows = [(100 * k + i, "word " * n, f"s{k}") for k, size in enumerate(sizes) for i, n in enumerate([size // 2, size - size // 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(docs).groupBy("source_size").agg({"target": "max", "taken": "sum"}).collect()
    assert sorted(r.source_size for r in taken) == sizes
    for r in taken:
        assert abs(r["sum(taken)"] - r["max(target)"]) <= 1 + 0.02 * r.source_size
    assert mixing.mixture(docs).selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == sum(r["sum(taken)"] for r in taken)
