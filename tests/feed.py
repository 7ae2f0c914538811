"""Rows of the order change feed, made up for tests."""

import datetime as dt

CHANGES = (
    "change_seq bigint, order_id bigint, op string, changed_at timestamp_ntz, status string, member_id bigint, "
    "amount_text string, expected_version int, ext_ref string, batch_id int, arrived_at timestamp_ntz"
)


def change(seq, order_id, op, status=None, member=None, amount=None):
    at = dt.datetime(2024, 2, 1) + dt.timedelta(minutes=seq)
    return (seq, order_id, op, at, status, member, amount, None, None, seq, at)
