"""The list of open orders while made-up order rows arrive file by file."""

import os

import pytest

from builders import frame, ts
from marketlens.sources.tables import stream_table
from marketlens.streaming.open_orders import follow_open_orders

JUNE, JULY = ts("2022-06-01"), ts("2022-07-01")
ARRIVALS = [
    [
        {"order_id": 1, "order_status": "created", "order_estimated_delivery_date": JULY},
        {"order_id": 2, "order_status": "delivered"},
        {"order_id": 3, "order_status": "Delivered ", "order_approved_at": JUNE},
        {"order_id": 4, "order_status": "shipped", "order_delivered_carrier_date": JUNE},
    ],
    [
        {"order_id": 1, "order_status": "created", "order_approved_at": JUNE, "order_estimated_delivery_date": JUNE},
        {"order_id": 2, "order_status": "created"},
        {"order_id": 4, "order_status": "shipped", "order_delivered_customer_date": JULY},
        {"order_id": 5, "order_status": None},
    ],
    [{"order_id": 3, "order_status": "canceled"}, {"order_id": 5, "order_status": "shipped"}],
]
LISTS = [
    {(1, "created", JULY), (3, "approved", None), (4, "shipped", None)},
    {(1, "approved", JULY), (3, "approved", None), (5, "created", None)},
    {(1, "approved", JULY), (5, "created", None)},
]


def _arrive(spark, folder, rows):
    frame(spark, "shop_orders", rows).coalesce(1).write.mode("append").parquet(folder)


def _follow(spark, scratch, folder):
    orders = stream_table(spark, folder, "shop_orders", files_per_batch=1)
    rows = follow_open_orders(orders, os.path.join(scratch, "out"), refresh_seconds=1).collect()
    assert len(rows) == len({row.order_id for row in rows})
    return {tuple(row) for row in rows}


def test_list_follows_arrivals_over_restarts(spark, scratch):
    folder = os.path.join(scratch, "orders")
    for rows, want in zip(ARRIVALS, LISTS):
        _arrive(spark, folder, rows)
        assert _follow(spark, scratch, folder) == want
    assert _follow(spark, scratch, folder) == LISTS[-1]


@pytest.mark.parametrize("order", [(2, 1, 0), (1, 1, 2, 0, 2)])
def test_order_and_repeats_of_arrivals_change_nothing(spark, scratch, order):
    folder = os.path.join(scratch, "orders")
    for i in order:
        _arrive(spark, folder, ARRIVALS[i])
    assert _follow(spark, scratch, folder) == LISTS[-1]


def test_no_orders_give_an_empty_list(spark, scratch):
    folder = os.path.join(scratch, "orders")
    _arrive(spark, folder, [])
    assert _follow(spark, scratch, folder) == set()


def test_a_failed_batch_is_read_again(spark, scratch):
    folder = os.path.join(scratch, "orders")
    _arrive(spark, folder, ARRIVALS[0])
    broken = stream_table(spark, folder, "shop_orders").selectExpr(
        "* except (order_status)", "if(order_id = 4, raise_error('made up for the test'), order_status) as order_status"
    )
    with pytest.raises(Exception, match="made up for the test"):
        follow_open_orders(broken, os.path.join(scratch, "out"))
    assert _follow(spark, scratch, folder) == LISTS[0]
