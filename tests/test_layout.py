"""The clustered silver table keeps its rows, and every customer and day lies in few files."""

import math
from collections import Counter, defaultdict

import pytest

from tidemark.plans import jobs
from tidemark.plans.tableset import table


@pytest.mark.parametrize("tables,n", [("sf0.01", 100), ("odd", 30)])
def test_values_lie_in_few_files(spark, data_dir, tables, n):
    folder = f"{data_dir}/{tables}"
    out = jobs.silver_cluster_by_columns(spark, folder, n).cache()
    given = table(spark, folder, "silver_txn")
    assert out.drop("file").exceptAll(given).isEmpty() and given.exceptAll(out.drop("file")).isEmpty()

    rows = out.selectExpr("file", "user_id", "try_to_date(left(timestamp, 10), 'yyyy-MM-dd') AS day").collect()
    sizes = Counter(r["file"] for r in rows)
    assert len(sizes) <= n and max(sizes.values()) <= 2 * len(rows) / n + 10
    for column in ("user_id", "day"):
        held = defaultdict(list)
        for r in rows:
            if r[column] is not None:
                held[r["file"]].append(r[column])
        ranges = [(min(v), max(v)) for v in held.values()]
        for value, count in Counter(r[column] for r in rows if r[column] is not None).items():
            assert sum(a <= value <= b for a, b in ranges) <= n * count / len(rows) + 4 * math.sqrt(n)
