import pytest
from pyspark.sql import functions as F

import brute
import model
from bouncer.operators.decode import decode_records
from bouncer.plans.delivery import DELIVERY_SCHEMA

# Made-up record values covering every decoding rule, including broken ones.
ODD_VALUES = [
    b'{"deliveryId":"D1","truckId":"T1","numberOfTires":12,"destination":"Lyon"}',
    b'{"deliveryId":{"id":"D2"},"truckId":"T1","numberOfTires":12}',
    b'{"deliveryId":"D3","numberOfTires":"12"}',
    b'{"deliveryId":"D3","numberOfTires":""}',
    b'{"deliveryId":"D4","numberOfTires":12.5}',
    b'{"deliveryId":"D4","numberOfTires":12.0}',
    b'{"deliveryId":"D5","numberOfTires":true}',
    b'{"deliveryId":"D6","numberOfTires":4294967312}',
    b'{"deliveryId":"D6","numberOfTires":2147483647}',
    b'{"deliveryId":"D6","numberOfTires":-2147483648}',
    b'{"deliveryId":"D6","numberOfTires":2147483648}',
    b'[{"deliveryId":"D7"}]',
    b'"D8"',
    b"42",
    b"true",
    b'{"deliveryId":"D9","numberOfTires":3} //resent',
    b"{'deliveryId':'D10'}",
    b'{"deliveryId":"D11","deliveryId":"D11b","numberOfTires":1,"numberOfTires":"x"}',
    b'{"deliveryId":"D12","numberOfTires":"x","numberOfTires":2}',
    b'{"DeliveryId":"D13","numberOfTires":5}',
    b"null",
    b"  null \n",
    b"",
    b"  \n ",
    b'{"deliveryId":"D14"',
    b'{"deliveryId":12,"truckId":true,"destination":null}',
    b'{"deliveryId":null,"numberOfTires":null}',
    b'{"deliveryId":"a\\u00e9\\n","truckId":" t ","destination":"\xc3\xa9\xe2\x82\xac"}',
    b'{"deliveryId":[1,2]}',
    b'{"destination":{"x":1}}',
    b'{"deliveryId":"D17","numberOfTires":NaN}',
    b'{"deliveryId":"D19",}',
    b'{"deliveryId":"D20","numberOfTires":012}',
    b'{"deliveryId":"\xff"}',
    b'\n {"deliveryId":"D21","numberOfTires":-1}',
    b'{"deliveryId":"D22","destination":{"a":1,"a":2}}',
    b'{"deliveryId":"D23","notes":{"a":1,"a":2}}',
    b'{"deliveryId":"D24","destination":{"a":1,"a":2}',
    b'{"deliveryId":1.50,"truckId":1e3,"destination":-0.0}',
    b'{"deliveryId":123456789012345678901234567890123456789012,"truckId":"1.50","destination":"[x"}',
    b'{"deliveryId":1E+05,"truckId":"\\"9.0\\"","notes":{"deliveryId":2.0},"numberOfTires":"x","numberOfTires":3}',
    b'{"deliveryId":-0,"truckId":"-5","destination":"\\"deliveryId\\":7.0"}',
    b'{"deliveryId":5.0,"notes":[' + b'"a\\n",' * 20_000 + b"1.0]}",
    b"{}",
    None,
]


def test_decode_matches_model_on_odd_values(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ODD_VALUES)], "i int, value binary")
    rows = decode_records(df, DELIVERY_SCHEMA).orderBy("i").collect()
    assert len(rows) == len(ODD_VALUES)
    for r in rows:
        status, reason, payload = model.decode(ODD_VALUES[r.i])
        assert r.decode_status == status, ODD_VALUES[r.i]
        assert r.decode_reason == reason, ODD_VALUES[r.i]
        got = None if r.payload is None else r.payload.asDict()
        assert got == payload, ODD_VALUES[r.i]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_decode_matches_model_on_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    df = spark.read.parquet(f"{folder}/booking_records.parquet")
    got = {
        (r.topic, r.partition, r.offset): (r.decode_status, r.decode_reason, None if r.payload is None else r.payload.asDict())
        for r in decode_records(df, DELIVERY_SCHEMA).collect()
    }
    for r in brute.distinct(brute.load(folder, "booking_records")):
        assert got[brute.pos(r)] == model.decode(r["value"]), r["value"]


def test_each_parse_appears_once_in_the_plan(spark, sf001):
    """The typed parse and the two conditional ones, into VARIANT fields and with
    the text of numbers, each appear once in the optimised plan, even when the
    result is filtered on a decoded field."""
    df = spark.read.parquet(f"{sf001}/booking_records.parquet")
    out = decode_records(df, DELIVERY_SCHEMA).where(F.col("payload.numberOfTires") > 10)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    typed = "from_json(StructField(deliveryId,StringType,true), StructField(truckId,StringType,true), StructField("
    assert plan.count(typed + "numberOfTires") == 1
    assert plan.count(typed + "destination") == 1
    assert plan.count("from_json(StructField(deliveryId,VariantType") == 1


def test_decode_other_field_types(spark):
    from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

    schema = StructType(
        [
            StructField("id", LongType()),
            StructField("ok", BooleanType()),
            StructField("score", DoubleType()),
            StructField("name", StringType()),
        ]
    )
    # Made-up values with the expected (status, reason, payload) written out by hand.
    cases = [
        (b'{"id":9007199254740993,"ok":true,"score":1,"name":"a"}', "decoded", None, (9007199254740993, True, 1.0, "a")),
        (b'{"id":1,"ok":false,"score":2.5}', "decoded", None, (1, False, 2.5, None)),
        (b'{"id":1.0}', "failed", "wrong_type", None),
        (b'{"id":18446744073709551616}', "failed", "wrong_type", None),
        (b'{"ok":"true"}', "failed", "wrong_type", None),
        (b'{"ok":1}', "failed", "wrong_type", None),
        (b'{"score":"1.5"}', "failed", "wrong_type", None),
        (b'{"score":true}', "failed", "wrong_type", None),
        (b'{"name":{"x":1}}', "failed", "wrong_type", None),
        (b'{"id":null,"ok":null,"score":null,"name":null}', "decoded", None, (None, None, None, None)),
        (b'{"id":"1","id":2}', "decoded", None, (2, None, None, None)),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, value binary")
    for r in decode_records(df, schema).orderBy("i").collect():
        _, status, reason, payload = cases[r.i]
        got = None if r.payload is None else tuple(r.payload)
        assert (r.decode_status, r.decode_reason, got) == (status, reason, payload), cases[r.i][0]
