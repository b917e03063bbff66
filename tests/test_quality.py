"""The quality gate: report, critical halt, quarantine and boundaries."""

import pytest

from tidemark.operators import quality as q


def frame(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, amount double")


def report(df):
    return {r["rule"]: r for r in q.quality_report(df, q.transaction_rules()).collect()}


def test_worked_gate(spark):
    df = frame(spark, [("t1", 10.0), ("t2", 0.0), ("t3", -5.0), ("t4", 100000.0), ("t5", None)])
    rep = report(df)
    assert (rep["order_id_not_null"]["pass_rate"], rep["order_id_not_null"]["passed"]) == (1.0, True)
    assert (rep["order_amount_positive"]["pass_rate"], rep["order_amount_positive"]["failed_rows"]) == (0.4, 3)
    assert (rep["valid_order_date"]["pass_rate"], rep["valid_order_date"]["failed_rows"]) == (0.4, 3)
    assert [r["position"] for r in q.quality_report(df, q.transaction_rules()).collect()] == [1, 2, 3]
    result = q.evaluate_gate(q.quality_report(df, q.transaction_rules()).collect())
    clean, bad = q.quarantine_split(df, q.transaction_rules(), result.breached)
    assert [r["transaction_id"] for r in clean.collect()] == ["t1"]
    got = {r["transaction_id"]: r["_failed_rules"] for r in bad.collect()}
    assert got == {
        "t2": ["order_amount_positive"],
        "t3": ["order_amount_positive", "valid_order_date"],
        "t4": ["valid_order_date"],
        "t5": ["order_amount_positive", "valid_order_date"],
    }


def test_critical_halt_reports_every_rule(spark):
    df = frame(spark, [("t1", 10.0), (None, 5.0)])
    with pytest.raises(q.DataQualityError) as err:
        q.run_gate(df, q.transaction_rules())
    assert "order_id_not_null" in str(err.value) and len(err.value.report) == 3


def test_empty_input_passes(spark):
    rep = report(frame(spark, []))
    assert all(r["pass_rate"] == 1.0 and r["passed"] for r in rep.values())


def test_exact_threshold_passes(spark):
    df = frame(spark, [(f"t{i}", 1.0) for i in range(99)] + [("z", 0.0)])
    rep = report(df)
    assert rep["order_amount_positive"]["passed"] and rep["order_amount_positive"]["pass_rate"] == 0.99
    result = q.evaluate_gate(q.quality_report(df, q.transaction_rules()).collect())
    clean, bad = q.quarantine_split(df, q.transaction_rules(), result.breached)
    assert bad.count() == 0 and clean.count() == 100


def test_text_amounts_fail_rule_not_job(spark):
    df = spark.createDataFrame([("t1", "1.5"), ("t2", "n/a")], "transaction_id string, amount string")
    rep = report(df)
    assert rep["order_amount_positive"]["failed_rows"] == 1


def test_one_scan_for_all_rules(spark):
    df = frame(spark, [("t1", 10.0)])
    plan = q.quality_report(df, q.transaction_rules() * 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") == 1
