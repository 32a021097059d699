"""Structured Streaming jobs over the invoice and order-line streams.

Every job keeps its progress and keyed state in a Spark checkpoint folder and
its results in tables of a ``Database``. A batch stores what it adds as a part of
its own, so one that runs again after a failure replaces that part, and a stopped
query resumes where it left off.
"""
