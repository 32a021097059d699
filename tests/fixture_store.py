"""A small hand-made store whose rows hit the awkward cases: repeated rows,
corrected invoices, nulls, references to missing rows, shared names, a
non-buyer, a one-order buyer, invoices without lines and dates on month ends
and exactly on churn cutoffs. All names, addresses and emails are made up for
the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from soundledger.sources.store import SCHEMAS, TABLES


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


ROWS = {
    "genre": [(1, "Rock"), (2, "rock"), (3, "Jazz"), (4, "Metal")],
    "media_type": [(1, "MPEG audio file"), (2, "AAC audio file")],
    "artist": [(1, "Alpha"), (2, "Beta"), (3, "Beta"), (4, None), (5, "Beta ")],
    "album": [(10, "Hits", 1), (11, "Hits", 2), (12, "Live", 3), (13, "Solo", 4), (14, "Lost", None),
              (15, "Ghost", 99), (16, "Late", 5)],
    "track": [
        (100, "Intro", 10, 1, 1, "Ann", 200000, 1000, D("0.99")),
        (101, "Song", 11, 1, 2, None, 180000, None, D("0.99")),
        (102, "Tune", 12, 2, 3, "Bo", 210000, 2000, D("1.29")),
        (103, "Jam", 13, 1, 4, None, 150000, 1500, D("0.99")),
        (104, "Noise", 14, 2, None, None, 100000, 900, D("0.99")),
        (105, "Echo", 15, 1, 1, None, 120000, 800, D("0.99")),
        (106, "Unsold", 10, 1, 1, None, 130000, 700, D("0.99")),
        (107, "Song", 12, 1, 3, None, 140000, 600, D("1.99")),
        (108, "Orphan", None, 2, 2, None, 110000, 500, D("0.99")),
        (109, "Late Song", 16, 1, 4, None, 115000, 400, D("0.99")),
    ],
    "patron": [
        (1, "Ana", "Lima", None, "1 Road", "Springfield", "CA", "USA", "111", None, None, "ana@example.com"),
        (2, "Bea", "Nor", "Big Co", "2 Road", "Shelby", None, "USA ", None, None, None, "bea@example.com"),
        (3, "Cid", None, None, "3 Road", "Toronto", None, "Canada", "333", None, None, " cid@example.com"),
        (4, "Dee", "Oak", None, "4 Road", None, "ON", "Canada", None, None, None, "dee@example.com"),
        (5, "Eve", "Pine", None, "5 Road", "Paris", None, "France", "555", None, None, "eve@example.com"),
        (6, "Fay", "Quill", None, "6 Road", "Lyon", None, "France", "666", None, None, "fay@example.com"),
        (7, "Ana", "Lima", None, "1 Road", "Springfield", "CA", "usa", "111", None, None, "ANA@example.com "),
        (8, "Gus", "Ray", None, "8 Road", "Austin", "TX", "USA", "888", None, None, "gus@example.com"),
    ],
    # (invoice_id, customer_id, invoice_date, address, city, state, country, postal, total, recorded_at)
    "invoice": [
        (1, 1, T("2023-01-15 10:00:00"), "1 Road", "Springfield", "CA", "USA", "111", D("2.97"), T("2023-01-15 10:05:00")),
        (1, 1, T("2023-01-15 10:00:00"), "1 Road", "Springfield", "CA", "USA", "111", D("2.97"), T("2023-01-15 10:05:00")),
        (2, 1, T("2023-08-31 00:00:00"), None, "Remote", None, "USA", None, D("5.00"), T("2023-08-31 00:01:00")),
        (2, 1, T("2023-08-31 00:00:00"), None, "Remote", None, "USA", None, D("4.50"), T("2023-09-20 12:00:00")),
        (3, 2, T("2024-02-29 23:59:59"), "2 Road", "Shelby", None, "USA ", None, D("1.29"), T("2024-03-01 00:00:10")),
        (4, 3, T("2024-01-31 08:00:00"), "3 Road", "Toronto", None, "Canada", "333", D("0.00"), T("2024-01-31 08:01:00")),
        (5, 3, T("2024-04-30 08:00:00"), "3 Road", "Toronto", None, "Canada", "333", D("3.28"), T("2024-04-30 08:01:00")),
        (6, 4, T("2024-06-30 12:00:00"), "4 Road", None, "ON", "Canada", None, D("1.98"), T("2024-07-30 12:00:00")),
        (7, 6, T("2024-12-31 18:00:00"), "6 Road", "Lyon", None, "France", "666", D("0.99"), T("2024-12-31 18:02:00")),
        (8, 99, T("2024-05-05 05:05:05"), "9 Road", "Nowhere", None, "Mars", None, D("9.99"), T("2024-05-05 05:06:00")),
        (9, 1, T("2024-12-31 18:00:00"), None, "Remote", None, "Brazil", None, D("7.77"), T("2024-12-31 18:30:00")),
        (10, 8, T("2024-06-30 18:00:00"), "8 Road", "Austin", "TX", "USA", "888", D("2.00"), T("2024-06-30 18:01:00")),
        (11, 8, T("2022-03-01 09:00:00"), "8 Road", "Austin", "TX", "USA", "888", D("1.50"), T("2022-03-01 09:01:00")),
        (12, 1, T("2024-12-31 18:00:00"), None, "Remote", None, "USA", None, D("0.99"), T("2024-12-31 18:00:30")),
    ],
    # (invoice_line_id, invoice_id, track_id, unit_price, quantity)
    "invoice_line": [
        (1000, 1, 100, D("0.99"), 1), (1001, 1, 101, D("0.99"), 1), (1002, 1, 102, D("0.99"), 1),
        (1002, 1, 102, D("0.99"), 1),
        (1003, 2, 100, D("0.99"), 2), (1004, 2, 103, D("0.99"), 1), (1005, 2, 100, D("0.50"), 3),
        (1006, 3, 102, D("1.29"), 1),
        (1007, 5, 105, D("0.99"), 2), (1008, 5, None, D("0.99"), 1), (1009, 5, 107, D("1.30"), 1),
        (1010, 6, 101, D("0.99"), 2), (1011, 6, 555, D("0.99"), 1),
        (1012, 7, 104, D("0.99"), None),
        (1013, 8, 100, D("0.99"), 1), (1014, 8, 109, D("9.00"), 1),
        (1015, 42, 100, D("0.99"), 1), (1016, 42, 101, D("0.99"), 1),
        (1017, 9, 101, D("0.99"), 1), (1018, 9, 103, D("0.99"), 1), (1019, 9, 109, D("0.99"), 5),
        (1020, 10, 107, D("1.00"), 2), (1021, 11, 100, D("1.50"), 1),
        (1022, 12, 108, D("0.99"), 1), (1023, 1, 109, D("0.99"), 0),
    ],
}


def write_fixture(spark, folder: str) -> str:
    for t in TABLES:
        spark.createDataFrame(ROWS[t], SCHEMAS[t]).coalesce(1).write.parquet(f"{folder}/{t}.parquet")
    return folder
