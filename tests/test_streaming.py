"""Incremental ingest: each file once, batch and stream share the table, new fields grow it."""

import datetime as dt
import os
import uuid

from tidemark.plans.bronze import ingest_batch


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_stream_to_silver_keeps_latest_line_per_id(spark, tmp_path):
    """Two micro-batches upserted into silver: each id ends with its latest line; a replay changes nothing."""
    from tidemark.streaming.flows import stream_to_silver

    db = f"v_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/wh'")
    table, land, cp = f"{db}.silver", tmp_path / "land", str(tmp_path / "cp")
    files = [
        ("txn/2025-12-01/a.json", ['{"transaction_id": "t1", "amount": 1, "status": "pending"}', "not json",
                                   '{"transaction_id": "t2", "amount": "n/a"}', '{"transaction_id": "t1", "amount": 1, "status": "approved"}']),
        ("txn/2025-12-02/b.json", ['{"transaction_id": "t2", "amount": 2.5, "status": "approved"}', "",
                                   '{"transaction_id": null, "amount": 3}', '{"transaction_id": null, "amount": 3}']),
    ]
    for i, (rel, lines) in enumerate(files):
        write(str(land / rel), lines)
        os.utime(str(land / rel), (1_700_000_000 + i, 1_700_000_000 + i))
    run_time = dt.datetime(2026, 1, 10, tzinfo=dt.timezone.utc)
    stream_to_silver(spark, table, str(land), cp, run_time, max_files_per_trigger=1)
    got = sorted((r["transaction_id"] or "", r["amount"], r["status"]) for r in spark.table(table).collect())
    assert got == [("", 3.0, None), ("", 3.0, None), ("t1", 1.0, "approved"), ("t2", 2.5, "approved")]
    before = spark.table(table).select("transaction_id", "_silver_hash").collect()
    for name in ("1", ".1.crc"):  # as if the stream had stopped before it committed the last micro-batch
        (tmp_path / "cp" / "commits" / name).unlink(missing_ok=True)
    stream_to_silver(spark, table, str(land), cp, run_time, max_files_per_trigger=1)
    assert sorted(map(tuple, spark.table(table).select("transaction_id", "_silver_hash").collect()), key=str) == sorted(map(tuple, before), key=str)


def test_first_seen_ids_live_in_the_checkpoint(spark, tmp_path):
    """Made-up lines in three runs: an id is passed on once, and still known when its row has left the table."""
    from tidemark.streaming.flows import STREAM_BATCH, first_seen

    db = f"f_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/wh'")
    table, land, cp = f"{db}.seen", tmp_path / "land", str(tmp_path / "cp")

    def land_file(name, at, *lines):
        write(str(land / name), [f'{{"transaction_id": {i}, "amount": {amount}}}' for i, amount in lines])
        os.utime(str(land / name), (1_700_000_000 + at, 1_700_000_000 + at))

    def run(**options):
        out = first_seen(spark, table, str(land), cp, keep_null_ids=True, **options)
        return sorted((r["transaction_id"] or "", r["amount"]) for r in out.collect())

    land_file("b.json", 0, ('"t1"', 1), ('"t1"', 2), ("null", 3))
    land_file("a.json", 1, ('"t1"', 4), ('"t2"', 5), ("null", 3))
    assert run() == [("", 3.0), ("", 3.0), ("t1", 1.0), ("t2", 5.0)]
    land_file("c.json", 2, ('"t2"', 6), ('"t3"', 7))
    land_file("d.json", 3, ('"t3"', 8), ("null", 9))
    everything = [("", 3.0), ("", 3.0), ("", 9.0), ("t1", 1.0), ("t2", 5.0), ("t3", 7.0)]
    assert run(max_files_per_trigger=1) == everything
    last = sorted(int(f.name) for f in (tmp_path / "cp" / "commits").iterdir() if f.name.isdigit())[-1]
    for name in (f"{last}", f".{last}.crc"):  # as if the stream had stopped before it committed the last micro-batch
        (tmp_path / "cp" / "commits" / name).unlink(missing_ok=True)
    assert run() == everything

    first = min(r[0] for r in spark.table(table).select(STREAM_BATCH).collect())
    spark.sql(f"ALTER TABLE {table} DROP PARTITION ({STREAM_BATCH} = '{first}')")
    land_file("e.json", 4, ('"t1"', 10))
    assert run() == [("", 9.0), ("t3", 7.0)]
