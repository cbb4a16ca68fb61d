"""Waiting hours of single users, and reminders sent while the stream still runs."""

import tempfile

from emporium.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from emporium.streaming.cart_reminders import settle

M = MICROS_PER_MINUTE


def cart(minute, log_id, goods=1):
    return minute * M, log_id, False, goods


def buy(minute, log_id):
    return minute * M, log_id, True, 1


def test_hour_includes_its_last_instant():
    assert settle([cart(0, 1), cart(60, 2, goods=2)], None)[0] == [(0, 2, 2)]
    assert settle([cart(0, 1), buy(60, 2)], None)[0] == []
    assert settle([cart(0, 1), (MICROS_PER_HOUR + 1, 2, True, 1)], None)[0] == [(0, 1, 1)]


def test_purchase_closes_the_hour_and_a_later_cart_opens_another():
    assert settle([cart(0, 1), buy(5, 2), cart(6, 3), buy(70, 4)], None)[0] == [(6 * M, 1, 1)]


def test_rows_of_one_instant_follow_their_ids():
    assert settle([cart(0, 2), buy(0, 1)], None)[0] == [(0, 1, 1)]
    assert settle([cart(0, 1), buy(0, 2)], None)[0] == []


def test_order_of_arrival_and_copies_do_not_matter():
    rows = [cart(30, 4), cart(0, 1), buy(-5, 9), cart(0, 1), cart(61, 5)]
    assert settle(rows, None) == settle(sorted(rows), None) == ([(0, 2, 1), (61 * M, 1, 1)], [])


def test_open_hours_wait_for_the_watermark():
    rows = [cart(0, 1), cart(61, 2)]
    assert settle(rows, 59 * M) == ([], rows)
    assert settle(rows, 60 * M) == ([(0, 1, 1)], rows[1:])
