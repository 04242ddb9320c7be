"""Missing and late deliveries per sender, from hand-built rows."""

from __future__ import annotations

import datetime as dt

from landed_rows import INBOX_SCHEMA
from ledgerline.operators.deliveries import sender_delivery_gaps


def test_gaps_and_delays(spark):
    day = dt.datetime
    mails = [("p1", " A@x ", day(2025, 2, 3, 23, 59)), ("p1b", "a@x", day(2025, 1, 30)), ("w", "a@x", day(2025, 4, 1)), ("p2", "B@x", day(2025, 3, 1)),
             ("stray", "c@x", day(2025, 3, 1)), ("p1", "a@x", day(2025, 2, 9))]
    inbox = spark.createDataFrame([(i, name, None, at, 1, sender, "c") for i, (name, sender, at) in enumerate(mails)], INBOX_SCHEMA)
    kind = "source_file string, month_key string"
    payroll = spark.createDataFrame([("p1", "2025-01"), ("p1b", "2025-01"), ("p2", "2025-02"), ("p1", "2025-01")], kind)
    workbooks = spark.createDataFrame([("w", "2025-01"), ("w", "2025-03")], kind)
    assert sorted(map(tuple, sender_delivery_gaps(inbox, payroll, workbooks).collect())) == [
        ("a@x", "2025-01", 2, 1, -1, 60), ("a@x", "2025-02", 0, 0, None, None), ("a@x", "2025-03", 0, 1, None, 1),
        ("b@x", "2025-02", 1, 0, 1, None), ("b@x", "2025-03", 0, 0, None, None)]
