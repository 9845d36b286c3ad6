"""The lasting table of latest rows."""

from __future__ import annotations

import pytest

from discreet.operators.deliveries import LatestTable

SCHEMA = "participant_id string, submitted_at timestamp_ntz, q int"


def rows(spark, *values):
    from datetime import datetime

    return spark.createDataFrame([(i, d and datetime(2020, 1, d), q) for i, d, q in values], SCHEMA)


def test_deliveries_insert_replace_and_leave_alone(spark, tmp_path):
    folder = f"{tmp_path}/answers"
    with pytest.raises(ValueError, match="nothing was merged"):
        LatestTable(spark, folder).read()
    first = rows(spark, ("a", 3, 1), ("a", 2, 9), ("b", None, 1), (None, 5, 1), ("c", 4, 1))
    second = rows(spark, ("a", 2, 5), ("b", 1, 2), ("c", 4, 2), ("d", 1, 1), ("d", 1, 1))
    for delivery in (first, second, second, first):
        LatestTable(spark, folder).merge(delivery)  # each merge opens the table anew
    table = LatestTable(spark, folder)
    assert [tuple(r)[:-1] for r in table.log().orderBy("delivery").collect()] == [
        (1, 3, 3, 0, 0, 3), (2, 4, 1, 2, 1, 4), (3, 4, 0, 0, 4, 4), (4, 3, 0, 0, 3, 4),
    ]
    assert sorted((r.participant_id, r.submitted_at and r.submitted_at.day, r.q) for r in table.read().collect()) == [
        ("a", 3, 1), ("b", 1, 2), ("c", 4, 2), ("d", 1, 1),
    ]
