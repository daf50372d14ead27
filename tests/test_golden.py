"""Nineteen hand-made raw lines with hand-computed clean rows and reports."""

import datetime

import pytest

from shoptrail.operators import cleaning, quality, reports

from tests.conftest import lines_frame

# Made-up raw events: padding, case, negative values, offsets, late repeats,
# quoted numbers, missing required fields and one broken line.
GOLDEN = [
    '{"timestamp":"2024-03-01T10:00:00.250000+00:00","user_id":"u_1","session_id":"s_1","event_type":"page_view","product_id":"p_1","category":"books"}',
    '{"timestamp":"2024-03-01T10:05:00+00:00","user_id":"u_1","session_id":"s_1","event_type":" Page_View ","product_id":"p_1","category":" books "}',
    '{"timestamp":"2024-03-01T10:06:00+00:00","user_id":"u_1","session_id":"s_1","event_type":"add_to_cart","product_id":"p_1","quantity":2,"price":10.5,"category":"books"}',
    '{"timestamp":"2024-03-01T10:07:00+00:00","user_id":"u_1","session_id":"s_1","event_type":"purchase","product_id":"p_1","quantity":2,"price":10.5,"category":"books"}',
    '{"timestamp":"2024-03-01T10:59:59.999999+00:00","user_id":"u_2","session_id":"s_2","event_type":"purchase","product_id":"p_2","quantity":3,"price":-4.0,"category":"toys"}',
    '{"timestamp":"2024-03-01T11:00:00+00:00","user_id":"u_2","session_id":"s_2","event_type":"purchase","product_id":"p_2","quantity":-1,"price":8.0,"category":"toys"}',
    '{"timestamp":"2024-03-01T11:10:00+00:00","user_id":"u_2","session_id":"s_3","event_type":"search","search_query":"tea"}',
    '{"timestamp":"2024-03-01T11:20:00+00:00","user_id":"u_3","session_id":"s_3","event_type":"remove_from_cart","product_id":"p_1","quantity":1,"price":10.5,"category":"Books"}',
    '{"timestamp":"2024-03-01T23:30:00-02:00","user_id":"u_3","session_id":"s_4","event_type":"page_view","product_id":"p_3","category":"toys"}',
    '{"timestamp":"2024-03-02T01:45:00+00:00","user_id":"u_3","session_id":"s_4","event_type":"purchase","product_id":"p_3","quantity":0,"price":5.0,"category":"toys"}',
    '{"timestamp":"not-a-time","user_id":"u_4","session_id":"s_5","event_type":"purchase","product_id":"p_3","quantity":1,"price":2.0,"category":"toys"}',
    '{"timestamp":"2024-03-02T02:00:00+00:00","user_id":"","session_id":"s_6","event_type":"wishlist","product_id":"p_4","category":"  "}',
    '{"timestamp":"2024-03-01T10:07:00+00:00","user_id":"u_1","session_id":"s_1","event_type":"purchase","product_id":"p_1","quantity":2,"price":10.5,"category":"books"}',
    '{"timestamp":"2024-03-02T02:10:00+00:00","user_id":"u_4","session_id":"s_5","event_type":"purchase","product_id":"p_2","quantity":"2.7","price":"1.25","category":"toys"}',
    '{"timestamp":null,"user_id":"u_5","session_id":"s_7","event_type":"search"}',
    '{"timestamp":"2024-03-02T03:00:00+00:00","user_id":null,"session_id":"s_7","event_type":"search"}',
    '{"timestamp":"2024-03-02T03:00:00+00:00","user_id":"u_5","event_type":"search"}',
    '{"timestamp":"2024-03-02T03:00:00+00:00","user_id":"u_5","session_id":"s_7","event_type":null}',
    "{broken",
]

D1, D2 = datetime.date(2024, 3, 1), datetime.date(2024, 3, 2)


@pytest.fixture(scope="module")
def silver(spark):
    return cleaning.clean_events(lines_frame(spark, GOLDEN)).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_rows(silver):
    got = {(r.user_id, r.event_type, r.product_id, r.category, r.quantity, r.price, r.revenue, r.hour)
           for r in silver.collect()}
    assert silver.count() == 14
    assert ("u_1", "page_view", "p_1", "books", None, None, None, "10") in got
    assert ("u_2", "purchase", "p_2", "toys", 3, None, None, "10") in got
    assert ("u_2", "purchase", "p_2", "toys", None, 8.0, None, "11") in got
    assert ("u_3", "purchase", "p_3", "toys", 0, 5.0, 0.0, "01") in got
    assert ("u_4", "purchase", "p_3", "toys", 1, 2.0, 2.0, None) in got
    assert ("", "wishlist", "p_4", "", None, None, None, "02") in got
    assert ("u_4", "purchase", "p_2", "toys", 2, 1.25, 2.5, "02") in got
    assert ("u_3", "remove_from_cart", "p_1", "Books", 1, 10.5, None, "11") in got


def test_reconciliation(spark):
    got = quality.load_reconciliation(lines_frame(spark, GOLDEN)).first().asDict()
    assert got == {"raw_rows": 19, "malformed": 1, "incomplete": 4, "silver_rows": 14,
                   "null_event_ts": 1, "unaccounted": 0}


def test_quarantine_reasons(spark):
    got = {(r.line_no, r.reason) for r in quality.quarantine_bad_lines(lines_frame(spark, GOLDEN)).collect()}
    assert got == {(15, "missing_timestamp"), (16, "missing_user_id"), (17, "missing_session_id"),
                   (18, "missing_event_type"), (19, "malformed")}


def test_conversion_funnel(silver):
    assert rows(reports.conversion_funnel(silver)) == [
        ("p_1", 2, 1, 2, 0.5, 2.0, 1.0),
        ("p_3", 1, 0, 2, 0.0, 0.0, 2.0),
        ("p_2", 0, 0, 3, 0.0, 0.0, 0.0),
        ("p_4", 0, 0, 0, 0.0, 0.0, 0.0),
    ]


def test_hourly_revenue(silver):
    assert rows(reports.hourly_revenue(silver)) == [
        ("2024", "03", "01", "10", 42.0, 7, 3),
        ("2024", "03", "01", "11", None, None, 1),
        ("2024", "03", "02", "01", 0.0, 0, 1),
        ("2024", "03", "02", "02", 2.5, 2, 1),
        (None, None, None, None, 2.0, 1, 1),
    ]


def test_top_viewed_products(silver):
    assert rows(reports.top_viewed_products(silver)) == [("p_1", "books", 2), ("p_3", "toys", 1)]


def test_category_performance(silver):
    assert rows(reports.category_performance(silver)) == [
        (D1, "Books", 1, 0, 0, 1, 0, 0),
        (D1, "books", 5, 2, 1, 0, 2, 0),
        (D1, "toys", 2, 0, 0, 0, 2, 0),
        (D2, "", 1, 0, 0, 0, 0, 0),
        (D2, "toys", 3, 1, 0, 0, 2, 0),
        (None, "toys", 1, 0, 0, 0, 1, 0),
    ]


def test_daily_user_activity(silver):
    assert rows(reports.daily_user_activity(silver)) == [(D1, 3, 3, 9), (D2, 3, 3, 4), (None, 1, 1, 1)]
