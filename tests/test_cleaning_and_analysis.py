"""Hand-made cases for cleaning, reconciliation and analysis. All rows are made up for the tests."""

import datetime as dt
import os

from builders import tables, ts
from marketlens.operators.median import doubled_medians
from marketlens.plans import categories, cleaning, customers, delivery_risk, forecast, payments, reports, sellers
from marketlens.sources.tables import load_tables


def _line(order, number, product=1, seller=1, price=10, freight=1):
    return {"order_id": order, "order_item_id": number, "product_id": product, "seller_id": seller, "price": price, "freight_value": freight}


def _paid(order, number, value):
    return {"order_id": order, "payment_sequential": number, "payment_type": "voucher", "payment_installments": 1, "payment_value": value}


def test_reconciliation_of_unpaid_unlisted_and_incomplete_orders(spark):
    t = tables(
        spark,
        shop_orders=[{"order_id": i, "order_status": "x"} for i in (1, 1, 2, 3)],
        order_items=[_line(1, 1), _line(1, 1), _line(1, 2, price="0.10", freight="0.20"), _line(3, 1, freight=None), _line(4, 1)],
        order_payments=[_paid(1, 1, "11.30"), _paid(1, 1, "11.30"), _paid(3, 1, 5), _paid(5, 1, 7), _paid(5, 2, None)],
    )
    got = {r.order_id: tuple(r)[1:] for r in payments.order_payment_reconciliation(t).collect()}
    assert got == {
        1: (True, 2, 1, 11.3, 11.3, 0.0),
        2: (True, 0, 0, None, None, None),
        3: (True, 1, 1, None, 5.0, None),
        4: (False, 1, 0, 11.0, None, None),
        5: (False, 0, 2, None, None, None),
    }


def test_clean_load_rejects_lines_with_their_order_and_settles(spark, scratch):
    t = tables(
        spark,
        customers=[{"customer_id": 1}, {"customer_id": 1}, {"customer_id": 1, "customer_state": "AA"}],
        products=[{"product_id": 1}],
        sellers=[{"seller_id": 1}],
        shop_orders=[{"order_id": i, "order_status": "x", "customer_id": c} for i, c in ((1, 1), (2, 9), (3, None))],
        order_items=[_line(1, 1), _line(1, 1), _line(1, 2, product=8, seller=8), _line(2, 1), _line(9, 1)],
        order_payments=[_paid(1, 1, 5), _paid(2, 1, 5)],
    )
    want = {
        "customers": (3, 1, 0, 2),
        "products": (1, 0, 0, 1),
        "sellers": (1, 0, 0, 1),
        "category_translation": (0, 0, 0, 0),
        "shop_orders": (3, 0, 2, 1),
        "order_items": (5, 1, 3, 1),
        "order_payments": (2, 0, 1, 1),
    }
    for _ in range(2):  # the second run replaces the output of the first
        assert {r[0]: tuple(r)[1:] for r in cleaning.clean_tables_load(t, scratch).collect()} == want
    rejected = spark.read.parquet(os.path.join(scratch, "rejected", "order_items.parquet"))
    assert sorted((r.order_id, sorted(r.dangling_ids)) for r in rejected.collect()) == [
        (1, ["product_id", "seller_id"]),
        (2, ["order_id"]),
        (9, ["order_id"]),
    ]
    again = cleaning.clean_tables_load(load_tables(spark, os.path.join(scratch, "accepted")), os.path.join(scratch, "again"))
    assert {r[0]: tuple(r)[1:] for r in again.collect()} == {n: (w[3], 0, 0, w[3]) for n, w in want.items()}


def test_cohorts_count_customers_once_a_month(spark):
    bought = [(1, "2022-01-31"), (1, "2022-01-02"), (1, "2023-02-01"), (2, "2022-01-05"), (3, "2022-02-01"), (None, "2022-01-01")]
    orders = [{"order_id": i, "order_status": "x", "customer_id": c, "order_purchase_timestamp": ts(d)} for i, (c, d) in enumerate(bought)]
    orders += orders + [{"order_id": 99, "order_status": "x", "customer_id": 7}]
    got = {(str(r[0]), r[1]): (r[2], r[3]) for r in customers.customer_cohort_retention(tables(spark, shop_orders=orders)).collect()}
    assert got == {("2022-01-01", 0): (2, 1.0), ("2022-01-01", 13): (1, 0.5), ("2022-02-01", 0): (1, 1.0)}


def _products(*names):
    return {
        "products": [{"product_id": i, "product_category_name": n} for i, n in enumerate(names, 1)],
        "category_translation": [{"product_category_name": n, "product_category_name_english": n[0].upper()} for n in sorted(set(names))],
    }


def test_pairs_need_two_categories_not_two_lines(spark):
    # Product 3 has another local name for the category of product 1.
    t = tables(spark, **_products("a", "b", "a2"), order_items=[_line(1, 1), _line(1, 2, 2), _line(1, 2, 2), _line(2, 1), _line(2, 2, 3), _line(3, 1, 2)])
    assert [tuple(r) for r in categories.categories_bought_together(t).collect()] == [("A", "B", 1, 1 * 3 / (2 * 2))]


def test_price_limits_are_included_exactly(spark):
    prices = [25, 25, 25, "2.50", "2.51", 250, "249.99", None]
    t = tables(spark, **_products("a"), order_items=[_line(1, i, price=p) for i, p in enumerate(prices)] * 2)
    got = categories.price_outliers_by_category(t).collect()
    assert sorted((r.order_item_id, r.price, r.median_price) for r in got) == [(3, 2.5, 25.0), (5, 250.0, 25.0)]


def test_medians_of_a_very_uneven_group(spark):
    groups = {"one": [7], "two": [1, 10**9], "many": [5] * 5000 + list(range(0, 2_000_000, 401)), "low": [-3, -3, 0, 1]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None)]
    got = {r[0]: r[1] for r in doubled_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    assert got == {g: sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2] for g, v in groups.items()}


def test_spelling_matches_within_one_error(spark):
    names = ["toy", "toys ", "TOYZ", "tyos", "x" * 500, "", "ab"]
    t = tables(
        spark,
        products=[{"product_id": i, "product_category_name": n} for i, n in enumerate([*names, "toys", "toy", None])],
        category_translation=[{"product_category_name": n, "product_category_name_english": n.upper()} for n in ("toys", "boys", "b")],
    )
    got = {(r[0], r[1], r[3], r[4]) for r in cleaning.category_spelling_matches(t).collect()}
    assert got == {
        ("toy", "toys", 1, 2),
        ("toys ", "toys", 0, 1),
        ("toys ", "boys", 1, 1),
        ("TOYZ", "toys", 1, 1),
        ("tyos", None, None, 1),
        ("x" * 500, None, None, 1),
        ("", "b", 1, 1),
        ("ab", "b", 1, 1),
    }


def test_idle_periods_of_one_sale_and_repeated_days(spark):
    days = {1: "2022-03-01 23:00:00", 2: "2022-03-31 01:00:00", 3: "2022-03-31 05:00:00", 4: "2022-04-29", 5: None}
    t = tables(
        spark,
        shop_orders=[{"order_id": i, "order_status": "x", "order_purchase_timestamp": d and ts(d)} for i, d in days.items()],
        order_items=[_line(1, 1), _line(2, 1), _line(3, 1), _line(3, 2), _line(5, 1), _line(1, 2, seller=2)],
    )
    got = {(r[0], str(r[1]), str(r[2]), r[3]) for r in sellers.seller_idle_periods(t).collect()}
    assert got == {(1, "2022-03-01", "2022-03-31", 30), (2, "2022-03-01", "None", 59)}


def _risk_error(rows, outcome, key):
    return sum((key(r) - outcome[r.order_id]) ** 2 for r in rows if r.order_id in outcome) / len(outcome)


def test_risk_beats_the_plain_share_and_ignores_later_rows(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.1"))
    cutoff = dt.datetime(2023, 7, 1)
    orders = [r for r in t.orders.collect() if r.order_purchase_timestamp and r.order_estimated_delivery_date]

    def days(r):
        return (r.order_estimated_delivery_date.date() - r.order_purchase_timestamp.date()).days

    past, groups = [], {}
    for r in orders:
        if r.order_delivered_customer_date and max(r.order_purchase_timestamp, r.order_delivered_customer_date) < cutoff:
            past.append(r.order_delivered_customer_date > r.order_estimated_delivery_date)
            groups.setdefault(days(r), []).append(past[-1])
    outcome = {
        r.order_id: r.order_delivered_customer_date > r.order_estimated_delivery_date
        for r in orders
        if r.order_purchase_timestamp >= cutoff and r.order_delivered_customer_date
    }
    scored = delivery_risk.late_delivery_risk(t).collect()
    assert len(scored) == sum(r.order_purchase_timestamp >= cutoff for r in orders)
    assert all(0 <= r.late_risk <= 1 for r in scored)

    def plain(r):
        known = groups.get(days(r), past)
        return sum(known) / len(known)

    assert _risk_error(scored, outcome, lambda r: r.late_risk) <= _risk_error(scored, outcome, plain) + 0.001


def test_nothing_to_learn_from_gives_no_risk(spark):
    newer = {"order_id": 1, "order_status": "x", "order_purchase_timestamp": ts("2023-08-01"), "order_estimated_delivery_date": ts("2023-08-09")}
    got = delivery_risk.late_delivery_risk(tables(spark, shop_orders=[newer, newer])).collect()
    assert [(r.order_id, r.late_risk) for r in got] == [(1, None)] * 2


def test_a_price_is_divided_among_the_payment_types_of_its_order(spark):
    def by(order, number, kind, value):
        return {**_paid(order, number, value), "payment_type": kind}

    t = tables(
        spark,
        **_products("a", "b"),
        order_items=[_line(1, 1, price=90), _line(1, 1, price=90), _line(1, 2, 2, price=15), _line(2, 1, price=7), _line(3, 1, price=None), _line(4, 1, 9)],
        order_payments=[by(1, 1, "card", 60), by(1, 1, "card", 60), by(1, 2, "slip", 50), by(1, 3, "card", 40), by(1, 4, "gift", 0), by(2, 1, "card", -1)],
    )
    got = {(r[0], r[1]): round(r[2], 9) for r in categories.category_sales_by_payment_type(t).collect()}
    assert got == {("A", "card"): 60, ("A", "slip"): 30, ("B", "card"): 10, ("B", "slip"): 5, ("A", None): 7}


def test_grades_equal_a_count_of_smaller_customers(spark):
    bought = [(i, i * i % 13 % 8, f"2022-01-{1 + i * 7 % 11:02d}") for i in range(60)] + [(1, 50, "2023-01-01"), (90, None, "2022-01-01"), (91, 51, None)]
    orders = [{"order_id": o, "order_status": "x", "customer_id": c, "order_purchase_timestamp": d and ts(d)} for o, c, d in bought]
    items = [_line(o, n, price=None if o % 9 == 4 else o % 5) for o in range(40) for n in (1, 2)]
    rows = customers.customer_segments(tables(spark, shop_orders=orders * 2, order_items=items * 2)).collect()
    want = {}
    for o, c, d in bought:
        if c is not None and d:
            last, count, spent = want.get(c, (ts(d), 0, 0))
            want[c] = max(last, ts(d)), count + 1, spent + (2 * (o % 5) if o < 40 and o % 9 != 4 else 0)
    assert {r.customer_id: (r.last_purchase, r.orders, r.spent) for r in rows} == want

    def grades(values):
        return tuple(1 + 5 * sum(w[i] < values[i] for w in want.values()) // len(want) for i in range(3))

    assert {r.customer_id: tuple(r)[4:] for r in rows} == {c: grades(v) for c, v in want.items()}
    assert customers.customer_segments(tables(spark)).count() == 0


def test_scorecard_takes_shares_of_the_orders_that_can_be_told(spark):
    def order(i, status="x", carrier=None, arrived=None, promised=None):
        names = ("order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
        return {"order_id": i, "order_status": status, **{n: d and ts(d) for n, d in zip(names, (carrier, arrived, promised))}}

    def line(order_id, number, seller, limit, price=10):
        return {**_line(order_id, number, seller=seller, price=price), "shipping_limit_date": ts(limit)}

    t = tables(
        spark,
        shop_orders=[
            order(1, "canceled", "2022-01-05"),
            order(1, "x", "2022-01-02", "2022-01-09", "2022-01-08"),
            order(2, "Canceled", None, "2022-01-09", "2022-01-09"),
            order(3, carrier="2022-01-01", arrived="2022-01-02"),
        ],
        order_items=[line(1, 1, 7, "2022-01-04"), line(1, 1, 7, "2022-01-04"), line(1, 2, 7, "2022-01-09"), line(1, 3, 8, "2022-01-05", None)]
        + [line(2, 1, 7, "2022-01-01"), line(3, 1, 7, "2022-01-01"), line(9, 1, 7, "2022-01-01")],
    )
    got = {r.seller_id: tuple(r)[1:] for r in sellers.seller_scorecard(t).collect()}
    assert got == {7: (4, 50.0, 0.5, 0.5, 1 / 3), 8: (1, None, 0.0, 1.0, 1.0)}


def _sales(*monthly):
    """Tables with one order of the given price per ``(state, month, price)``."""
    states = sorted({s for s, _, _ in monthly}, key=str)
    return {
        "customers": [{"customer_id": i, "customer_state": s} for i, s in enumerate(states)],
        "shop_orders": [
            {"order_id": i, "order_status": "x", "customer_id": states.index(s), "order_purchase_timestamp": ts(m)} for i, (s, m, _) in enumerate(monthly)
        ],
        "order_items": [_line(i, 1, price=p) for i, (_, _, p) in enumerate(monthly)],
    }


def test_forecast_extends_the_line_of_all_states(spark):
    # In all 10, 20, 0 and 40 from June to September; later months must not matter.
    t = tables(spark, **_sales(("AA", "2023-06-02", 10), ("AA", "2023-07-02", 15), (None, "2023-07-09", 5), ("AA", "2023-09-30", 40), ("BB", "2023-10-01", 999)))
    got = {(str(r.month), r.customer_state): round(r.expected_sales, 6) for r in forecast.sales_forecast_by_state(t).collect()}
    line = {"2023-10-01": 35.0, "2023-11-01": 42.0, "2023-12-01": 49.0}
    assert got == {(m, s): round(v * part, 6) for m, v in line.items() for s, part in (("AA", 65 / 70), (None, 5 / 70))}
    assert forecast.sales_forecast_by_state(tables(spark)).count() == 0


def test_forecast_is_close_to_what_followed(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.1"))
    expected = {(r.month, r.customer_state): r.expected_sales for r in forecast.sales_forecast_by_state(t).collect()}
    actual = {(r.month, r.customer_state): r.total_sales or 0 for r in reports.monthly_sales_by_state(t).collect()}
    missed = sum(abs(v - actual.get(k, 0)) for k, v in expected.items())
    assert missed < 0.5 * sum(actual.get(k, 0) for k in expected)
