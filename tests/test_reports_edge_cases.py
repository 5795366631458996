"""Hand-made cases for the report semantics. All rows are made up for the tests."""

from decimal import Decimal

import pytest

from builders import tables, ts
from marketlens.operators import profile
from marketlens.plans import derived, reports
from marketlens.plans.export import workbook_bundle


def _orders_for_state(state_customer, n, start_id, **extra):
    base = {
        "customer_id": state_customer,
        "order_status": "delivered",
        "order_purchase_timestamp": ts("2022-03-01 10:00:00"),
        "order_delivered_customer_date": ts("2022-03-05 10:00:00"),
        "order_estimated_delivery_date": ts("2022-03-04 10:00:00"),
    }
    base.update(extra)
    return [dict(base, order_id=start_id + i) for i in range(n)]


def test_threshold_keeps_only_states_with_enough_orders(spark):
    customers = [
        {"customer_id": 1, "customer_state": "AA"},
        {"customer_id": 2, "customer_state": "BB"},
    ]
    orders = _orders_for_state(1, 49, 1000) + _orders_for_state(2, 50, 2000)
    t = tables(spark, shop_orders=orders, customers=customers)
    for df in (reports.delivery_delay_by_state(t), reports.delivery_time_by_state(t)):
        assert [r[0] for r in df.collect()] == ["BB"]


def test_rows_without_a_start_count_towards_threshold_but_not_mean(spark):
    customers = [{"customer_id": 1, "customer_state": "AA"}]
    orders = _orders_for_state(1, 49, 1) + _orders_for_state(1, 1, 100, order_estimated_delivery_date=None)
    t = tables(spark, shop_orders=orders, customers=customers)
    rows = reports.delivery_delay_by_state(t).collect()
    assert rows == [("AA", 1.0)]


def test_early_delivery_is_negative(spark):
    customers = [{"customer_id": 1, "customer_state": "AA"}]
    orders = _orders_for_state(
        1,
        1,
        1,
        order_delivered_customer_date=ts("2022-03-02 12:00:00"),
        order_estimated_delivery_date=ts("2022-03-04 00:00:00"),
    )
    t = tables(spark, shop_orders=orders, customers=customers)
    assert reports.delivery_delay_by_state(t, min_orders=1).collect() == [("AA", -1.5)]


def test_canceled_with_delivery_date_is_in_delay_not_in_delivery_time(spark):
    customers = [{"customer_id": 1, "customer_state": "AA"}]
    orders = _orders_for_state(1, 1, 1, order_status="canceled")
    t = tables(spark, shop_orders=orders, customers=customers)
    assert reports.delivery_delay_by_state(t, min_orders=1).count() == 1
    assert reports.delivery_time_by_state(t, min_orders=1).count() == 0


def test_mean_rounds_half_away_from_zero_and_never_negative_zero(spark):
    customers = [{"customer_id": 1, "customer_state": "AA"}]
    # delays of -0.005 days (432 s early) and 0: mean -0.0025 rounds to 0, not -0.0
    orders = [
        {"order_id": 1, "customer_id": 1, "order_status": "x",
         "order_delivered_customer_date": ts("2022-01-01 00:00:00"),
         "order_estimated_delivery_date": ts("2022-01-01 00:07:12")},
        {"order_id": 2, "customer_id": 1, "order_status": "x",
         "order_delivered_customer_date": ts("2022-01-01 00:00:00"),
         "order_estimated_delivery_date": ts("2022-01-01 00:00:00")},
    ]
    t = tables(spark, shop_orders=orders, customers=customers)
    (state, v), = reports.delivery_delay_by_state(t, min_orders=1).collect()
    assert v == 0.0 and str(v) == "0.0"
    # a single delay of exactly -0.005 days rounds away from zero
    t = tables(spark, shop_orders=orders[:1], customers=customers)
    assert reports.delivery_delay_by_state(t, min_orders=1).collect()[0][1] == -0.01


def _catalogue(spark, orders, items):
    products = [
        {"product_id": 1, "product_category_name": "cama"},
        {"product_id": 2, "product_category_name": None},
        {"product_id": 3, "product_category_name": "sem_traducao"},
        {"product_id": 4, "product_category_name": "casa_a"},
        {"product_id": 5, "product_category_name": "casa_b"},
        {"product_id": 6, "product_category_name": "vazio"},
    ]
    translation = [
        {"product_category_name": "cama", "product_category_name_english": "bed"},
        {"product_category_name": "casa_a", "product_category_name_english": "home"},
        {"product_category_name": "casa_b", "product_category_name_english": "home"},
        {"product_category_name": "vazio", "product_category_name_english": "empty"},
    ]
    return tables(spark, shop_orders=orders, order_items=items, products=products, category_translation=translation)


def test_canceled_counts_lines_and_lookup_drops_and_merges(spark):
    orders = [{"order_id": 1, "order_status": "canceled"}, {"order_id": 2, "order_status": "cancelled"}]
    items = [
        {"order_id": 1, "order_item_id": i, "product_id": 1, "seller_id": 9, "price": 10} for i in (1, 2, 3)
    ] + [
        {"order_id": 1, "order_item_id": 4, "product_id": 2, "seller_id": 9, "price": 10},
        {"order_id": 1, "order_item_id": 5, "product_id": 3, "seller_id": 9, "price": 10},
        {"order_id": 1, "order_item_id": 6, "product_id": 4, "seller_id": 9, "price": 10},
        {"order_id": 1, "order_item_id": 7, "product_id": 5, "seller_id": 9, "price": 10},
        {"order_id": 2, "order_item_id": 1, "product_id": 1, "seller_id": 9, "price": 10},
    ]
    t = _catalogue(spark, orders, items)
    assert reports.canceled_by_category(t).collect() == [("bed", 3), ("home", 2)]


def test_all_null_prices_give_null_revenue_sorted_first(spark):
    items = [
        {"order_id": 1, "order_item_id": 1, "product_id": 6, "seller_id": 9, "price": None},
        {"order_id": 1, "order_item_id": 2, "product_id": 1, "seller_id": 9, "price": 5},
        {"order_id": 7, "order_item_id": 1, "product_id": 4, "seller_id": 9, "price": 2.5},
    ]
    t = _catalogue(spark, [], items)
    assert reports.top_categories_by_revenue(t).collect() == [("empty", None), ("bed", 5.0), ("home", 2.5)]


def _shipping(spark, orders, items, sellers=({"seller_id": 9},)):
    return tables(spark, shop_orders=orders, order_items=items, sellers=list(sellers))


def test_shipping_cost_is_weighted_per_line(spark):
    orders = [
        {"order_id": 1, "order_status": "delivered", "order_purchase_timestamp": ts("2022-05-03 10:00:00")},
        {"order_id": 2, "order_status": "delivered", "order_purchase_timestamp": ts("2022-05-20 10:00:00")},
    ]
    items = [
        {"order_id": 1, "order_item_id": 1, "product_id": 1, "seller_id": 9, "freight_value": 10},
        {"order_id": 1, "order_item_id": 2, "product_id": 1, "seller_id": 9, "freight_value": 10},
        {"order_id": 2, "order_item_id": 1, "product_id": 1, "seller_id": 9, "freight_value": 40},
    ]
    rows = reports.monthly_shipping_cost(_shipping(spark, orders, items)).collect()
    assert [r[1] for r in rows] == [20.0]


def test_shipping_cost_null_month_last_orphans_and_duplicate_sellers(spark):
    orders = [
        {"order_id": 1, "order_status": "delivered", "order_purchase_timestamp": ts("2022-05-03 10:00:00")},
        {"order_id": 2, "order_status": "delivered", "order_purchase_timestamp": None},
        {"order_id": 3, "order_status": "Delivered", "order_purchase_timestamp": ts("2022-05-03 10:00:00")},
    ]
    items = [
        {"order_id": 1, "order_item_id": 1, "product_id": 1, "seller_id": 9, "freight_value": 0.02},
        {"order_id": 1, "order_item_id": 2, "product_id": 1, "seller_id": 9, "freight_value": 0.03},
        {"order_id": 1, "order_item_id": 3, "product_id": 1, "seller_id": 404, "freight_value": 100},
        {"order_id": 2, "order_item_id": 1, "product_id": 1, "seller_id": 8, "freight_value": 1},
        {"order_id": 2, "order_item_id": 2, "product_id": 1, "seller_id": 9, "freight_value": 4},
        {"order_id": 3, "order_item_id": 1, "product_id": 1, "seller_id": 9, "freight_value": 50},
    ]
    sellers = [{"seller_id": 9}, {"seller_id": 8}, {"seller_id": 8}]
    rows = reports.monthly_shipping_cost(_shipping(spark, orders, items, sellers)).collect()
    # 0.025 rounds up to 0.03; seller 8 listed twice weighs double: (1 + 1 + 4) / 3 = 2.00
    assert [(r[0].isoformat() if r[0] else None, r[1]) for r in rows] == [("2022-05-01", 0.03), (None, 2.0)]


def test_sales_orphans_and_null_month(spark):
    orders = [
        {"order_id": 1, "customer_id": 1, "order_status": "canceled",
         "order_purchase_timestamp": ts("2022-05-03 10:00:00")},
        {"order_id": 2, "customer_id": 1, "order_status": "delivered", "order_purchase_timestamp": None},
    ]
    items = [
        {"order_id": 1, "order_item_id": 1, "product_id": 1, "seller_id": 9, "price": 3},
        {"order_id": 2, "order_item_id": 1, "product_id": 1, "seller_id": 9, "price": 4},
        {"order_id": 99, "order_item_id": 1, "product_id": 1, "seller_id": 9, "price": 5},
    ]
    products = [{"product_id": 1, "product_category_name": "cama"}]
    translation = [{"product_category_name": "cama", "product_category_name_english": "bed"}]
    customers = [{"customer_id": 1, "customer_state": "AA"}]
    t = tables(spark, shop_orders=orders, order_items=items, products=products,
               category_translation=translation, customers=customers)
    assert [r[1] for r in reports.monthly_sales(t).collect()] == [3.0]
    assert [r[2] for r in reports.monthly_sales_by_state(t).collect()] == [3.0]
    assert reports.top_categories_by_revenue(t).collect() == [("bed", 12.0)]


def test_fanout_repeats_pairs(spark):
    orders = [{"order_id": 1, "order_status": "delivered"}]
    items = [
        {"order_id": 1, "order_item_id": i, "product_id": 1, "seller_id": 9, "freight_value": f}
        for i, f in ((1, 1.5), (2, 2.5))
    ]
    payments = [
        {"order_id": 1, "payment_sequential": s, "payment_type": "voucher", "payment_installments": 1,
         "payment_value": v}
        for s, v in ((1, 10), (2, 10), (3, 0))
    ]
    t = tables(spark, shop_orders=orders, order_items=items, order_payments=payments)
    assert reports.freight_vs_payment(t).count() == 6


def test_basket_counts_lines_and_doubles_repeated_orders(spark):
    orders = [{"order_id": 1, "order_status": "delivered"}, {"order_id": 1, "order_status": "delivered"},
              {"order_id": 2, "order_status": "delivered"}]
    items = [
        {"order_id": 1, "order_item_id": 1, "product_id": 1, "seller_id": 9, "price": 2},
        {"order_id": 1, "order_item_id": 2, "product_id": 1, "seller_id": 9, "price": None},
        {"order_id": 1, "order_item_id": 3, "product_id": 77, "seller_id": 9, "price": 100},
        {"order_id": 2, "order_item_id": 1, "product_id": 1, "seller_id": 9, "price": None},
    ]
    products = [{"product_id": 1}]
    t = tables(spark, shop_orders=orders, order_items=items, products=products)
    got = sorted(reports.basket_size_vs_value(t).collect(), key=lambda r: r[0])
    assert got == [(1, None), (4, 4.0)]


def test_orders_sample_is_ordered_and_nulls_last(spark):
    orders = [{"order_id": i, "customer_id": 1, "order_status": "x"} for i in (3, 1, 2)]
    customers = [{"customer_id": 1, "customer_state": "AA", "customer_city": "c"}]
    payments = [
        {"order_id": 1, "payment_sequential": 1, "payment_type": "voucher", "payment_installments": 1,
         "payment_value": None},
        {"order_id": 1, "payment_sequential": 2, "payment_type": "voucher", "payment_installments": 1,
         "payment_value": 1},
        {"order_id": 2, "payment_sequential": 1, "payment_type": "bank_slip", "payment_installments": 1,
         "payment_value": 7},
        {"order_id": 3, "payment_sequential": 1, "payment_type": "bank_slip", "payment_installments": 1,
         "payment_value": 7},
    ]
    t = tables(spark, shop_orders=orders, customers=customers, order_payments=payments)
    got = [(r.order_id, r.payment_value) for r in reports.orders_sample(t, n=3).collect()]
    assert got == [(1, 1.0), (1, None), (2, 7.0)]


def test_empty_tables_give_empty_reports(spark):
    t = tables(spark)
    bundle = workbook_bundle(t)
    assert all(df.count() == 0 for df in bundle.values())
    assert reports.order_status_distribution(t).count() == 0


def test_state_sales_sum_to_monthly_sales_when_each_order_has_one_customer(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from marketlens.sources.tables import load_tables

    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    single = t.customers.groupBy("customer_id").count().filter("count = 1").select("customer_id")
    orders = t.orders.join(single, "customer_id", "left_semi")
    t2 = tables(spark)
    t2.frames.update(shop_orders=orders, order_items=t.items, customers=t.customers)
    by_state = (
        reports.monthly_sales_by_state(t2).groupBy("month").agg(F.round(F.sum("total_sales"), 2).alias("s"))
    )
    monthly = reports.monthly_sales(t2)
    joined = by_state.join(monthly, "month").filter(F.abs(F.col("s") - F.col("total_sales")) > 0.005)
    assert joined.count() == 0
    assert by_state.count() == monthly.count()


def test_decimal_prices_are_summed_exactly(spark):
    orders = [{"order_id": 1, "order_status": "x", "order_purchase_timestamp": ts("2022-01-01 00:00:00")}]
    items = [{"order_id": 1, "order_item_id": i, "product_id": 1, "seller_id": 1, "price": Decimal("0.10")}
             for i in range(10)]
    t = tables(spark, shop_orders=orders, order_items=items)
    assert reports.monthly_sales(t).collect()[0][1] == 1.0


def test_latest_order_rows_prefers_the_resent_delivered_row(spark):
    from marketlens.plans import basics

    first = {"order_id": 1, "customer_id": 5, "order_status": "shipped",
             "order_purchase_timestamp": ts("2022-01-01 10:00:00")}
    resent = dict(first, order_status="delivered", order_delivered_customer_date=ts("2022-01-09 10:00:00"))
    other = {"order_id": 2, "customer_id": 6, "order_status": "canceled"}
    t = tables(spark, shop_orders=[first, resent, first, other, other])
    got = {r.order_id: r.order_status for r in basics.latest_order_rows(t).collect()}
    assert got == {1: "delivered", 2: "canceled"}


def test_seller_state_delay_weighs_lines_per_listing(spark):
    from marketlens.plans import basics

    orders = [{"order_id": 1, "order_status": "canceled",
               "order_delivered_customer_date": ts("2022-01-03 00:00:00"),
               "order_estimated_delivery_date": ts("2022-01-02 00:00:00")},
              {"order_id": 2, "order_status": "delivered",
               "order_delivered_customer_date": ts("2022-01-01 00:00:00"),
               "order_estimated_delivery_date": ts("2022-01-02 00:00:00")}]
    items = [{"order_id": 1, "order_item_id": 1, "product_id": 1, "seller_id": 7},
             {"order_id": 2, "order_item_id": 1, "product_id": 1, "seller_id": 8}]
    # seller 8 is listed twice, under two states
    sellers = [{"seller_id": 7, "seller_state": "AA"}, {"seller_id": 8, "seller_state": "AA"},
               {"seller_id": 8, "seller_state": "BB"}]
    t = tables(spark, shop_orders=orders, order_items=items, sellers=sellers)
    got = sorted(basics.delivery_delay_by_seller_state(t, min_lines=1).collect())
    assert got == [("AA", 0.0), ("BB", -1.0)]


def test_limit_count_is_smaller_of_n_and_joined_rows(spark):
    from marketlens.plans import basics

    orders = [{"order_id": i, "customer_id": 1, "order_status": "x"} for i in (1, 2)]
    customers = [{"customer_id": 1, "customer_state": "AA"}]
    payments = [
        {"order_id": 1, "payment_sequential": s, "payment_type": "voucher", "payment_installments": 1,
         "payment_value": 1}
        for s in (1, 2)
    ] + [{"order_id": 2, "payment_sequential": 1, "payment_type": "voucher", "payment_installments": 1,
          "payment_value": 1}]
    t = tables(spark, shop_orders=orders, customers=customers, order_payments=payments)
    assert basics.limited_join_row_count(t, 1000).collect()[0][0] == 3
    assert basics.limited_join_row_count(t, 2).collect()[0][0] == 2
    assert basics.limited_join_row_count(t, 1).collect()[0][0] == 1


def test_late_share_counts_strictly_late_and_listings(spark):
    from marketlens.plans import basics

    base = {"customer_id": 1, "order_status": "delivered", "order_purchase_timestamp": ts("2022-04-02 08:00:00"),
            "order_estimated_delivery_date": ts("2022-04-10 00:00:00")}
    orders = [
        dict(base, order_id=1, order_delivered_customer_date=ts("2022-04-10 00:00:00")),  # on the estimate
        dict(base, order_id=2, order_delivered_customer_date=ts("2022-04-10 00:00:01")),  # one second late
        dict(base, order_id=3, order_delivered_customer_date=None),
        dict(base, order_id=4, order_status="Delivered", order_delivered_customer_date=ts("2022-05-01 00:00:00")),
    ]
    customers = [{"customer_id": 1, "customer_state": "AA"}, {"customer_id": 1, "customer_state": "AA"}]
    t = tables(spark, shop_orders=orders, customers=customers)
    (row,) = basics.late_delivery_share_by_state(t).collect()
    assert (row.customer_state, row.delivered_orders, row.late_orders, row.late_share) == ("AA", 4, 2, 50.0)


def test_repeat_customers_need_two_distinct_orders(spark):
    from marketlens.plans import basics

    march = ts("2022-03-05 10:00:00")
    orders = [
        {"order_id": 1, "customer_id": 1, "order_status": "x", "order_purchase_timestamp": march},
        {"order_id": 1, "customer_id": 1, "order_status": "x", "order_purchase_timestamp": march},  # a copy
        {"order_id": 2, "customer_id": 2, "order_status": "x", "order_purchase_timestamp": march},
        {"order_id": 3, "customer_id": 2, "order_status": "x", "order_purchase_timestamp": march},
    ]
    # customer 1 listed twice in one state, customer 2 in two states
    customers = [{"customer_id": 1, "customer_state": "AA"}, {"customer_id": 1, "customer_state": "AA"},
                 {"customer_id": 2, "customer_state": "AA"}, {"customer_id": 2, "customer_state": "BB"}]
    t = tables(spark, shop_orders=orders, customers=customers)
    got = [(r.customer_state, r.customers, r.repeat_customers, r.repeat_share)
           for r in basics.repeat_customer_share(t).collect()]
    assert got == [("AA", 2, 1, 50.0), ("BB", 1, 1, 100.0)]


def _shop(spark):
    """Made up: order 1 is stored twice, order 2 is canceled, order 3 has an unknown customer."""
    orders = [
        {"order_id": 1, "customer_id": 1, "order_status": "delivered", "order_purchase_timestamp": ts("2022-01-05 10:00:00")},
        {"order_id": 1, "customer_id": 1, "order_status": "delivered", "order_purchase_timestamp": ts("2022-01-05 10:00:00")},
        {"order_id": 2, "customer_id": 1, "order_status": "canceled", "order_purchase_timestamp": ts("2022-02-01 00:00:00")},
        {"order_id": 3, "customer_id": 9, "order_status": "delivered", "order_purchase_timestamp": None},
    ]
    lines = [(1, 1, 7, 1, 10, 2), (1, 2, 8, 1, 30, 6), (2, 1, 7, 1, 5, 1), (3, 1, 7, 2, 8, 2), (3, 2, 99, 2, None, 1), (4, 1, 7, 1, 1, 1)]
    items = [
        dict(zip(("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"), line)) for line in lines
    ]
    paid = [(1, 1, "voucher", 4), (1, 2, "credit_card", None), (2, 1, "voucher", 6), (3, 1, "voucher", 7), (5, 1, "voucher", 9)]
    payments = [
        dict(zip(("order_id", "payment_sequential", "payment_type", "payment_value"), p), payment_installments=1) for p in paid
    ]
    return tables(
        spark,
        shop_orders=orders,
        order_items=items,
        order_payments=payments,
        customers=[{"customer_id": 1, "customer_state": "AA"}],
        products=[{"product_id": 7, "product_category_name": "a"}, {"product_id": 8, "product_category_name": "b"}],
        sellers=[{"seller_id": 1, "seller_state": "SS"}, {"seller_id": 2, "seller_state": "TT"}],
    )


def test_payment_types_count_each_stored_order_of_known_customers(spark):
    rows = [tuple(r) for r in reports.payment_type_counts(_shop(spark)).collect()]
    assert rows == [("voucher", 3), ("credit_card", 2)]


def test_payment_values_need_an_order_but_no_customer(spark):
    assert sorted(r[0] for r in reports.payment_values(_shop(spark)).collect()) == [4, 4, 6, 7]


def test_delivered_prices_need_a_listed_product(spark):
    assert sorted(r[0] for r in reports.delivered_item_prices(_shop(spark)).collect()) == [8, 10, 10, 30, 30]


def test_freight_share_is_of_summed_amounts(spark):
    from marketlens.plans import basics

    rows = {(str(r[0]), r[1]): r[2] for r in basics.freight_share_by_seller_state(_shop(spark)).collect()}
    assert rows == {("2022-01-01", "SS"): 0.2, ("None", "TT"): 0.25}


def test_shipping_cost_texts_and_range(spark):
    month = ts("2022-01-01")
    t = _shop(spark)
    assert [(r[0] and str(r[0]), r[2]) for r in derived.shipping_cost_labels(t).collect()] == [("2022-01-01", "$4.00"), (None, "$1.50")]
    assert [tuple(r) for r in derived.shipping_cost_timeline(t).collect()] == [(month, 4.0), (None, 1.5)]
    assert [tuple(r) for r in derived.shipping_cost_month_range(t).collect()] == [(month.date(), 4.0)]
    assert derived.shipping_cost_month_range(t, "2022-02-01", "2022-12-01").collect() == []


def test_order_values_and_price_bins(spark):
    t = _shop(spark)
    assert [tuple(r) for r in derived.basket_value_extremes(t).collect()] == [(8.0, 44.0, 80.0)]
    assert [r[-1] for r in derived.price_histogram(t, bins=2).collect()] == [3, 2]


def test_pairs_are_counted_without_building_them(spark):
    for t in (_shop(spark), tables(spark)):
        assert reports.count_freight_payment_pairs(t).first()[0] == reports.freight_vs_payment(t).count()


def test_pairs_are_profiled_without_building_them(spark):
    days = [{"order_id": i, "order_status": "delivered"} for i in (1, 1, 2, 3, 4)]
    lines = [{"order_id": i, "freight_value": v} for i, v in [(1, 1), (1, 2.5), (1, None), (2, 9.99), (3, 70), (5, 80)]]
    paid = [{"order_id": i, "payment_value": v} for i, v in [(1, 10), (2, 4), (2, 4), (2, 7.01), (3, None), (4, 90), (5, 1)]]
    for t in (_shop(spark), tables(spark, shop_orders=days, order_items=lines, order_payments=paid)):
        want = profile.profile_rows(reports.freight_vs_payment(t))
        assert sorted(map(tuple, reports.freight_payment_anchors(t).collect())) == [pytest.approx(row) for row in sorted(want)]
    assert reports.freight_payment_anchors(tables(spark)).count() == 0
