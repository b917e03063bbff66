"""Lineage audits: landing files against bronze loads, and per-id version history."""

import datetime as dt

from tidemark.operators.audit import change_history, landing_file_lineage

UTC = dt.timezone.utc
T1 = dt.datetime(2025, 12, 1, 6, tzinfo=UTC)
T2 = dt.datetime(2025, 12, 2, 6, tzinfo=UTC)


def test_landing_file_lineage_states(spark):
    lines = spark.createDataFrame(
        [
            ("txn/2025-12-01/a.json", 1, '{"transaction_id": "t1"}'),
            ("txn/2025-12-01/a.json", 2, "   "),
            ("txn/2025-12-01/a.json", 3, '{"transaction_id": "t2"}'),
            ("txn/2025-12-02/b.json", 1, '{"transaction_id": "t3"}'),
        ],
        "file_path string, line_no int, line string",
    )
    # Made-up file URIs for the test: one landing file loaded twice, one loaded file not in the landing lines.
    bronze = spark.createDataFrame(
        [
            ("file:///land/txn/2025-12-01/a.json", T1),
            ("file:///land/txn/2025-12-01/a.json", T1),
            ("file:///land/txn/2025-12-01/a.json", T2),
            ("file:///land/txn/2025-12-01/a.json", T2),
            ("s3://bucket/land/txn/2025-11-30/z.json", T1),
        ],
        "_bronze_source_file string, _bronze_ingested_at timestamp",
    )
    got = {r["file_path"]: r for r in landing_file_lineage(lines, bronze).collect()}
    a, b, z = got["txn/2025-12-01/a.json"], got["txn/2025-12-02/b.json"], got["txn/2025-11-30/z.json"]
    assert (a["state"], a["landing_lines"], a["bronze_rows"], a["bronze_loads"], a["rows_match"]) == ("loaded", 2, 4, 2, True)
    assert (b["state"], b["landing_lines"], b["bronze_rows"], b["rows_match"]) == ("not_loaded", 1, 0, None)
    assert (z["state"], z["landing_lines"], z["bronze_rows"], str(z["arrival_day"])) == ("bronze_only", 0, 1, "2025-11-30")


def test_change_history_orders_versions_and_marks_latest(spark):
    schema = (
        "transaction_id string, amount double, status string, _bronze_ingested_at timestamp, "
        "_corrupt_record string, _rescued_data string"
    )
    # Made-up versions for the test, with one rescued and one deliberately corrupted row.
    rows = [
        ("t1", 10.0, "pending", T1, None, None),
        ("t1", 10.0, "pending", T1, None, None),
        ("t1", 10.0, "approved", T2, None, None),
        ("t1", 10.0, "pending", T2, None, None),
        ("t2", 5.0, "declined", T1, None, None),
        (None, 1.0, "approved", T1, None, None),
        ("t2", None, None, T2, None, '{"amount":"n/a"}'),
        (None, None, None, T2, "{broken", None),
    ]
    got = change_history(spark.createDataFrame(rows, schema)).collect()
    t1 = sorted((r for r in got if r["transaction_id"] == "t1"), key=lambda r: r["version_no"])
    assert [(r["status"], r["loads"], r["rows"], r["previous_status"]) for r in t1] == [
        ("pending", 2, 3, None),
        ("approved", 1, 1, "pending"),
    ]
    # Both versions were in the latest load; the greater change hash wins, as deduplication picks.
    latest = [r for r in t1 if r["is_latest"]]
    assert len(latest) == 1 and latest[0]["change_hash"] == max(r["change_hash"] for r in t1)
    t2 = [r for r in got if r["transaction_id"] == "t2"]
    assert len(t2) == 1 and t2[0]["is_latest"] and t2[0]["version_no"] == 1
    assert all(r["transaction_id"] is not None for r in got)
