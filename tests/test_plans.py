"""Shape of the physical plans: where shuffles, parses and Python run."""

from pyspark.sql import functions as F

from bouncer.operators.routing import route
from bouncer.plans import delivery
from bouncer.sources.envelopes import read_envelopes


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def records(spark, sf001):
    return read_envelopes(spark, f"{sf001}/booking_records.parquet")


def test_per_record_pipeline_has_no_shuffle_and_no_python(spark, sf001):
    routed = route(delivery.classify(records(spark, sf001), 2048), delivery.delivery_rules())
    text = plan_text(routed.where(F.col("outcome") == F.lit("failed")))
    assert "Exchange" not in text
    assert "EvalPython" not in text
    optimized = optimized_text(routed.where(F.col("outcome") == F.lit("kept")))
    typed = "from_json(StructField(deliveryId,StringType,true), StructField(truckId,StringType,true), StructField("
    assert optimized.count(typed + "numberOfTires") == optimized.count(typed + "destination") == 1
    assert optimized.count("from_json(StructField(deliveryId,VariantType") == 1


def test_reports_shuffle_only_narrow_rows(spark, sf001):
    rows = delivery.run_rows(records(spark, sf001), delivery.delivery_rules(), 2048)
    text = plan_text(rows)
    assert text.count("Exchange") == 1
    scan = [line for line in text.splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and "headers" not in " ".join(scan)


def test_spread_input_is_deduplicated_without_a_second_shuffle(spark, sf001):
    spread = read_envelopes(spark, f"{sf001}/booking_records.parquet", 4)
    rows = delivery.run_rows(spread, delivery.delivery_rules(), 2048)
    text = plan_text(rows)
    assert text.count("Exchange hashpartitioning") == 1


def test_filters_reach_the_scan(spark, sf001):
    df = records(spark, sf001).where(F.col("offset") >= F.lit(10)).select("offset")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(offset), GreaterThanOrEqual(offset,10)]" in text
