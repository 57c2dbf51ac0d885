import json

import pytest
from pyspark.sql import functions as F

import brute
import model
from bouncer.operators.routing import Recoverer, route
from bouncer.plans import delivery, jobs
from bouncer.plans.workspace import run_folder
from bouncer.sources.envelopes import ENVELOPE_SCHEMA
from bouncer.sources.sinks import FileRecordSink, RawBytesPublisher

TOPIC = delivery.INPUT_TOPIC


def envelopes(spark, values, keys=None):
    """Envelope rows at offsets 0.. of partition 0; values are JSON text or bytes."""
    rows = []
    for i, v in enumerate(values):
        value = v.encode() if isinstance(v, str) else v
        key = (keys[i] if keys else f"K{i}").encode()
        rows.append((TOPIC, 0, i, None, key, value, None))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def delivery_json(did, truck, tires, dest):
    obj = {}
    if did is not None:
        obj["deliveryId"] = did
    if truck is not None:
        obj["truckId"] = truck
    if tires is not None:
        obj["numberOfTires"] = tires
    if dest is not None:
        obj["destination"] = dest
    return json.dumps(obj)


def run(spark, values, policy=None, max_bytes=2048, keys=None):
    rows = delivery.run_rows(envelopes(spark, values, keys), policy or delivery.delivery_rules(), max_bytes)
    return {r.offset: r for r in rows.collect()}


# The four valid deliveries of inputs F1 and F2 in FIXTURES.md; two have too few tires.
VALID_DELIVERIES = [
    delivery_json("DEL001", "TRK001", 18, "Bordeaux"),
    delivery_json("DEL002", "TRK002", 7, "Paris"),
    delivery_json("DEL003", "TRK003", 10, "Lyon"),
    delivery_json("DEL004", "TRK004", 5, "Clermont-Ferrand"),
]


def test_valid_records_are_rekeyed_and_filtered(spark):
    out = run(spark, VALID_DELIVERIES)
    assert [out[i].outcome for i in range(4)] == ["kept", "dropped", "kept", "dropped"]
    assert out[0].out_key == "DEL001TRK001"
    assert out[2].out_key == "DEL003TRK003"
    assert all(out[i].error_class is None and out[i].dlq_topic is None for i in range(4))


@pytest.mark.parametrize(
    "policy_name, topic, partition",
    [
        ("delivery_rules", "invalid-delivery-dlq-topic", None),
        ("fixed_topic", "default-dlq-topic", None),
        ("recoverer", "default-dlq-topic", 0),
    ],
)
def test_one_invalid_record(spark, policy_name, topic, partition):
    policy = getattr(delivery, policy_name)()
    values = list(VALID_DELIVERIES)
    values[1] = delivery_json("DEL002", "TRK002", -3, "Paris")
    out = run(spark, values, policy, keys=["DEL001", "DEL002", "DEL003", "DEL004"])
    assert [out[i].outcome for i in range(4)] == ["kept", "failed", "kept", "dropped"]
    assert (out[1].error_phase, out[1].error_stage, out[1].error_class) == (
        "processing",
        "filter-tires-processor",
        "INVALID_DELIVERY",
    )
    assert (out[1].dlq_topic, out[1].dlq_partition) == (topic, partition)


def test_dead_letter_keeps_the_source_key_and_bytes(spark):
    values = list(VALID_DELIVERIES)
    values[1] = delivery_json("DEL002", "TRK002", -3, "Paris")
    df = envelopes(spark, values, ["DEL001", "DEL002", "DEL003", "DEL004"])
    routed = route(delivery.classify(df, 2048), delivery.delivery_rules())
    from bouncer.operators.records import dead_letters

    letters = dead_letters(routed).collect()
    assert len(letters) == 1
    assert letters[0].key == b"DEL002"
    assert letters[0].value == values[1].encode()
    names = [h.key for h in letters[0].headers]
    assert "dlq.error.class" in names and "dlq.source.offset" in names


def test_routing_rules_on_handmade_failures(spark):
    """Failures made by hand, as no pipeline would produce them, are routed
    by the rules in order; partition -1 is returned as NULL."""
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    payload = StructType(
        [
            StructField("deliveryId", StringType()),
            StructField("truckId", StringType()),
            StructField("numberOfTires", IntegerType()),
            StructField("destination", StringType()),
        ]
    )
    err = StructType([StructField(n, StringType()) for n in ("phase", "stage", "class", "message")])
    schema = StructType([StructField("i", IntegerType()), StructField("payload", payload), StructField("error", err)])
    # The failures of input F3 in FIXTURES.md.
    rows = [
        (0, ("DEL001", "TRK001", None, "Bordeaux"), ("processing", None, "GENERIC", "x")),
        (1, ("DEL002", "TRK002", 7, "Paris"), ("processing", None, "INVALID_DELIVERY", "x")),
        (2, ("DEL002", "TRK002", 7, "Paris"), ("processing", "select-key-processor", "GENERIC", "x")),
        (3, ("DEL002", "TRK002", 7, "Paris"), ("processing", "filter-tires-processor", "GENERIC", "x")),
    ]
    out = {r.i: (r.dlq_topic, r.dlq_partition) for r in route(spark.createDataFrame(rows, schema), delivery.delivery_rules()).collect()}
    assert out == {
        0: ("null-number-of-tires-dlq-topic", None),
        1: ("invalid-delivery-dlq-topic", None),
        2: ("select-key-processor-dlq-topic", None),
        3: ("default-dlq-topic", 0),
    }


# Made-up values for every kind of input, including broken ones, with the
# expected (outcome, error_stage, error_class, dlq_topic, dlq_partition).
OUTCOMES = [
    (delivery_json("D", "T", 10, "P"), "kept", None, None, None, None),
    (delivery_json("D", "T", 10, None), "kept", None, None, None, None),
    (delivery_json("D", "T", 0, "P"), "dropped", None, None, None, None),
    (delivery_json("D", "T", 9, "P"), "dropped", None, None, None, None),
    (delivery_json("D", "T", -1, "P"), "failed", "filter-tires-processor", "INVALID_DELIVERY", "invalid-delivery-dlq-topic", None),
    (delivery_json("D", "T", None, "P"), "failed", "filter-tires-processor", "NULL_FIELD", "null-number-of-tires-dlq-topic", None),
    (delivery_json(None, "T", 12, "P"), "failed", "select-key-processor", "NULL_FIELD", "select-key-processor-dlq-topic", None),
    (delivery_json("D", None, 12, "P"), "failed", "select-key-processor", "NULL_FIELD", "select-key-processor-dlq-topic", None),
    (delivery_json(None, "T", None, "P"), "failed", "select-key-processor", "NULL_FIELD", "null-number-of-tires-dlq-topic", None),
    (delivery_json(None, "T", 3, "P"), "failed", "select-key-processor", "NULL_FIELD", "select-key-processor-dlq-topic", None),
    (delivery_json(None, "T", -3, "P"), "failed", "select-key-processor", "NULL_FIELD", "select-key-processor-dlq-topic", None),
    (None, "failed", "select-key-processor", "NULL_FIELD", "select-key-processor-dlq-topic", None),
    ('{"deliveryId":"D","truckId":"T","numberOfTires":"many"}', "failed", None, "DECODE_ERROR", "default-dlq-topic", 0),
    ('{"deliveryId":"D","truckId":"T","numb', "failed", None, "DECODE_ERROR", "default-dlq-topic", 0),
    (delivery_json("D", "T", 18, "x" * 3000), "failed", None, "RECORD_TOO_LARGE", "default-dlq-topic", 0),
]


def test_outcome_for_every_kind_of_input(spark):
    out = run(spark, [o[0] for o in OUTCOMES])
    for i, (value, outcome, stage, cls, topic, part) in enumerate(OUTCOMES):
        r = out[i]
        assert (r.outcome, r.error_stage, r.error_class, r.dlq_topic, r.dlq_partition) == (outcome, stage, cls, topic, part), value


def test_size_limit_is_inclusive_and_counts_bytes(spark):
    value = delivery_json("D", "T", 12, "é")
    encoded = model.encode({"deliveryId": "D", "truckId": "T", "numberOfTires": 12, "destination": "é"})
    size = len("DT") + len(encoded)
    assert run(spark, [value], max_bytes=size)[0].outcome == "kept"
    assert run(spark, [value], max_bytes=size - 1)[0].error_class == "RECORD_TOO_LARGE"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_routed_job_matches_model(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = jobs.routed_delivery_job(spark, folder).collect()
    assert len(got) == len({(r.topic, r.partition, r.offset) for r in got})
    exp = model.routed_job(brute.load(folder, "booking_records"), brute.output_limit(folder))
    assert {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in got} == exp


def test_policy_changes_only_destinations(spark, sf001):
    base = {tuple(r)[:8] for r in jobs.routed_delivery_job(spark, sf001).collect()}
    for fn in (jobs.fixed_topic_delivery_job, jobs.recoverer_delivery_job, jobs.mixed_phase_policies, jobs.route_custom_function):
        rows = fn(spark, sf001).collect()
        assert {tuple(r)[:8] for r in rows} == base, fn.__name__


def test_policy_destinations(spark, sf001):
    rows = jobs.mixed_phase_policies(spark, sf001).collect()
    rules = {(r.topic, r.partition, r.offset): (r.dlq_topic, r.dlq_partition) for r in jobs.routed_delivery_job(spark, sf001).collect()}
    for r in rows:
        k = (r.topic, r.partition, r.offset)
        if r.outcome != "failed":
            assert (r.dlq_topic, r.dlq_partition) == (None, None)
        elif r.error_phase == "deserialization":
            assert (r.dlq_topic, r.dlq_partition) == ("default-dlq-topic", None)
        elif r.error_phase == "production":
            assert (r.dlq_topic, r.dlq_partition) == ("default-dlq-topic", 0)
        else:
            assert (r.dlq_topic, r.dlq_partition) == rules[k]
    fixed = jobs.fixed_topic_delivery_job(spark, sf001).collect()
    assert {(r.dlq_topic, r.dlq_partition) for r in fixed if r.outcome == "failed"} == {("default-dlq-topic", None)}
    custom = jobs.route_custom_function(spark, sf001).collect()
    assert {(r.topic, r.partition, r.offset): (r.dlq_topic, r.dlq_partition) for r in custom} == rules


def test_written_records_survive_a_round_trip(spark, sf001):
    """Kept records decode back to their fields; dead letters hold the source
    bytes; a rerun of the same batch writes nothing twice."""
    root = run_folder(spark, "test-round-trip")
    sinks = jobs.JobSinks.under(root)
    records = jobs.booking_records(spark, sf001)
    limit = jobs.output_limit(spark, sf001)
    jobs.run_delivery_job(records, delivery.delivery_rules(), limit, sinks)
    jobs.run_delivery_job(records, delivery.delivery_rules(), limit, sinks)
    written = sinks.topics.read(spark).collect()
    positions = [(r.source_topic, r.source_partition, r.source_offset) for r in written]
    assert len(positions) == len(set(positions))
    source = {brute.pos(r): r for r in brute.load(sf001, "booking_records")}
    exp = model.routed_job(brute.load(sf001, "booking_records"), limit)
    for r in written:
        k = (r.source_topic, r.source_partition, r.source_offset)
        if r.topic == delivery.OUTPUT_TOPIC:
            assert exp[k][0] == "kept"
            status, _, payload = model.decode(source[k]["value"])
            assert json.loads(r.value) == payload
            assert r.value == model.encode(payload)
            assert r.key == exp[k][1].encode()
        else:
            assert exp[k][0] == "failed" and exp[k][5] == r.topic
            assert r.key == source[k]["key"] and r.value == source[k]["value"]
    assert sum(1 for v in exp.values() if v[0] != "dropped") == len(written)


def test_recoverer_publishes_raw_bytes_with_its_own_writer(spark, sf001):
    root = run_folder(spark, "test-recoverer")
    sink = FileRecordSink(f"{root}/recovered")
    policy = Recoverer(delivery.DEFAULT_DLQ_TOPIC, 0, RawBytesPublisher(sink))
    jobs.run_delivery_job(jobs.booking_records(spark, sf001), policy, 2048, jobs.JobSinks.under(root))
    published = sink.read(spark).collect()
    source = {brute.pos(r): r for r in brute.load(sf001, "booking_records")}
    exp = model.routed_job(brute.load(sf001, "booking_records"), 2048)
    assert len(published) == sum(1 for v in exp.values() if v[0] == "failed")
    for r in published:
        k = (r.source_topic, r.source_partition, r.source_offset)
        assert (r.topic, r.partition) == ("default-dlq-topic", 0)
        headers = None if r.headers is None else [h.asDict() for h in r.headers]
        assert r.key == source[k]["key"] and r.value == source[k]["value"] and headers == source[k]["headers"]
    main = jobs.JobSinks.under(root).topics.read(spark)
    assert main.where(F.col("topic") != F.lit(delivery.OUTPUT_TOPIC)).count() == 0


def test_guarded_functions_fail_only_their_own_rows(spark, sf001):
    from bouncer.plans import user_functions

    rows = user_functions.guarded_user_function(spark, sf001).collect()
    exp = model.routed_job(brute.load(sf001, "booking_records"), None)
    got = {(r.topic, r.partition, r.offset): r for r in rows}
    assert len(got) == len(rows) == len(exp)
    for k, r in got.items():
        assert r.outcome == exp[k][0]
        if r.outcome == "failed" and exp[k][2] == "processing":
            assert r.error_stage == exp[k][3]
            assert r.error_class in ("TypeError", "INVALID_DELIVERY", "NULL_FIELD")
        if r.outcome == "kept":
            assert r.out_key == exp[k][1]


def test_column_route_and_per_phase_fallback(spark, sf001):
    from bouncer.operators.routing import ColumnRoute, FixedTopic, PerPhase, destination

    def by_class(error, payload, envelope):
        return destination(F.concat(F.lit("dlq-"), F.lower(error.getField("class"))), F.lit(-1))

    records = jobs.booking_records(spark, sf001)
    rows = delivery.run_rows(records, ColumnRoute(by_class), 2048).collect()
    for r in rows:
        if r.outcome == "failed":
            assert (r.dlq_topic, r.dlq_partition) == ("dlq-" + r.error_class.lower(), None)
        else:
            assert r.dlq_topic is None
    mixed = PerPhase({"deserialization": FixedTopic("bad-json")}, default=FixedTopic("other", 3))
    for r in delivery.run_rows(records, mixed, 2048).collect():
        if r.outcome == "failed":
            exp = ("bad-json", None) if r.error_phase == "deserialization" else ("other", 3)
            assert (r.dlq_topic, r.dlq_partition) == exp


def test_fail_stop_policy_is_not_written_as_routed(spark, sf001):
    from bouncer.operators.routing import FailStop

    root = run_folder(spark, "test-fail-stop-policy")
    with pytest.raises(ValueError):
        jobs.run_delivery_job(jobs.booking_records(spark, sf001), FailStop(), 2048, jobs.JobSinks.under(root))


def test_recoverer_callback_receives_every_failure_with_its_bytes(spark, sf001):
    from bouncer.plans import user_functions

    rows = user_functions.recoverer_callback_custom(spark, sf001).collect()
    exp = model.routed_job(brute.load(sf001, "booking_records"), brute.output_limit(sf001))
    source = {brute.pos(r): r for r in brute.load(sf001, "booking_records")}
    got = {(r.topic, r.partition, r.offset): r for r in rows}
    assert len(got) == len(rows)
    assert set(got) == {k for k, v in exp.items() if v[0] == "failed"}
    for k, r in got.items():
        assert (r.dlq_topic, r.dlq_partition, r.error_class) == ("default-dlq-topic", 0, exp[k][4])
        assert (r.key, r.value) == (source[k]["key"], source[k]["value"])


def test_guarded_functions_see_empty_objects_and_exact_integers(spark):
    from bouncer.operators.guarded import guarded_call
    from pyspark.sql.types import StringType

    rows = spark.createDataFrame([(1, (None, None)), (2, (12, "a")), (3, None)], "i int, p struct<n: int, s: string>").coalesce(1)
    got = {r.i: r.g for r in rows.select("i", guarded_call(lambda p: f"{p['n']}", StringType(), F.col("p")).alias("g")).collect()}
    assert (got[1].result, got[2].result, got[3].result) == ("None", "12", None)


def test_a_phase_told_to_stop_writes_nothing(spark, tmp_path):
    from bouncer.operators.routing import FailStop, FixedTopic, PerPhase
    from bouncer.plans.jobs import JobSinks, StoppedByPhase, run_delivery_job

    records = envelopes(spark, [delivery_json("DEL1", "TRK1", -4, "Lyon"), delivery_json("DEL2", "TRK1", 14, "Lyon")])
    for policies in ({"processing": FailStop(), "deserialization": FixedTopic("bad")}, {"deserialization": FixedTopic("bad")}):
        with pytest.raises(StoppedByPhase):
            run_delivery_job(records, PerPhase(policies), 2048, JobSinks.under(str(tmp_path)))
        assert not any(tmp_path.iterdir())


def test_a_wrong_result_fails_only_its_record(spark):
    """User functions made up for the test that return other types, nothing, or raise errors that can't be printed."""
    from bouncer.plans.user_functions import classify_with_functions

    class Unprintable(Exception):
        def __str__(self):
            raise ValueError

    def key(payload):
        if payload["deliveryId"] == "D4":
            raise Unprintable
        return {"D1": 5, "D2": "\ud800"}.get(payload["deliveryId"], "key")

    def keep(payload):
        return {3: 0, 5: None, 6: False}.get(payload["numberOfTires"], True)

    values = [b'{"deliveryId":"D%d","numberOfTires":%d}' % (i, i) for i in range(1, 8)]
    records = [("t", 0, i, None, None, value, None) for i, value in enumerate(values, 1)]
    rows = classify_with_functions(spark.createDataFrame(records, ENVELOPE_SCHEMA), key, keep, None).collect()
    found = {r.offset: (r.outcome, r.error and r.error["class"]) for r in rows}
    assert found == {
        1: ("failed", "TypeError"), 2: ("failed", "TypeError"), 3: ("failed", "TypeError"), 4: ("failed", "Unprintable"),
        5: ("failed", "NULL_FIELD"), 6: ("dropped", None), 7: ("kept", None),
    }


def test_a_caller_can_refuse_encoded_records(spark):
    from bouncer.operators.stages import check_output

    records = envelopes(spark, [delivery_json("DEL1", "TRK1", 14, "Lyon"), delivery_json("DEL2", "TRK1", 14, "Paris"), delivery_json("DEL3", "TRK1", 4, "Lyon")])
    check = check_output(~F.col("out_value").cast("string").contains("Lyon"), "CLOSED_CITY", "No deliveries to Lyon")
    rows = delivery.classify(records, 2048, check).orderBy("offset").collect()
    assert [(r.outcome, r.error and (r.error.phase, r.error["class"])) for r in rows] == [("failed", ("production", "CLOSED_CITY")), ("kept", None), ("dropped", None)]
