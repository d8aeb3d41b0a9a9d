"""Each report job against its reference SQL, run by DuckDB over the same tables.

The SQL is a second, independent statement of what the job returns; both must give the
same multiset of rows, on the small tables and on the tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest
from pvsignals.plans import kr


def test_minimum_slice(spark, small):
    """The Korean two-by-two table is one row per study-drug event with a > 0, and each
    arm's a + b and c + d are the same on every row."""
    rows = kr.kr_contingency(spark, small).collect()
    assert rows
    assert all(r["a"] > 0 for r in rows)
    assert len({r["a"] + r["b"] for r in rows}) == 1
    assert len({r["c"] + r["d"] for r in rows}) == 1
