"""Folders of many small files are listed and scanned in few tasks."""

from tidemark.functions.jsonfields import infer_field_types
from tidemark.plans import bronze
from tidemark.session import SMALL_FILE_CONF, expect_small_files, new_database
from tidemark.sources.landing import read_lines


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i}.json").write_text('{"transaction_id": "t%d"}\n' % i)
    lines = read_lines(spark, str(tmp_path))
    assert lines.count() == 600
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1


def test_settings_of_the_session_are_kept(spark):
    key = "spark.sql.files.openCostInBytes"
    session = spark.newSession()
    session.conf.set(key, "1234567")
    expect_small_files(session)
    assert session.conf.get(key) == "1234567"
    other = next(k for k in SMALL_FILE_CONF if k != key)
    assert session.conf.get(other) == SMALL_FILE_CONF[other]


def test_a_load_opens_its_files_once(spark, tmp_path, monkeypatch):
    """New fields and rows come from lines that are kept while the load runs."""
    (tmp_path / "a.json").write_text('{"transaction_id": "t1", "tier": "gold"}\n')
    plans, append = [], bronze.tables.append

    def watched(session, rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return append(session, rows, *args, **kwargs)

    monkeypatch.setattr(bronze.tables, "append", watched)
    table = f"{new_database(spark, 'once')}.bronze"
    assert bronze.ingest_batch(spark, table, str(tmp_path)) == 1
    assert "InMemoryTableScan" in plans[0]
    assert [r["tier"] for r in spark.table(table).collect()] == ["gold"]


def test_listings_leave_out_block_places(spark):
    session = spark.newSession()
    expect_small_files(session)
    assert session.conf.get("spark.sql.sources.ignoreDataLocality") == "true"


def test_a_new_bronze_table_is_listed_in_few_tasks(spark):
    session = spark.newSession()
    bronze.create_bronze(session, f"{new_database(session, 'fresh')}.bronze")
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    assert session.conf.get(key) == SMALL_FILE_CONF[key]


def test_known_fields_are_not_typed_again(spark):
    lines = spark.createDataFrame([('{"Amount": 5, "tier": "gold", "age": 3}',), ('{"amount": "x", "age": 2.5}',)], "line string")
    found = infer_field_types(lines, besides={"amount"}).collect()
    assert {(r["field"], r["spark_type"], r["rows_present"]) for r in found} == {("tier", "string", 1), ("age", "double", 2)}
