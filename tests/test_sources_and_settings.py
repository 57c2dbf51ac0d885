from pyspark.sql import functions as F

from bouncer.operators.records import RECORD_COLUMNS, dead_letters, output_records
from bouncer.operators.routing import route
from bouncer.plans import delivery
from bouncer.plans.scale import settings_for, stream_settings_for
from bouncer.sources.envelopes import INPUT_PARTITIONS, read_envelopes, spread_by_position
from bouncer.sources.sinks import KafkaRecordSink


def test_records_carry_their_destination_in_kafka_columns(spark, sf001):
    routed = route(delivery.classify(read_envelopes(spark, f"{sf001}/booking_records.parquet"), 2048), delivery.delivery_rules())
    for records in (dead_letters(routed), output_records(routed, delivery.OUTPUT_TOPIC)):
        assert records.columns == RECORD_COLUMNS
        frame = KafkaRecordSink.frame(records)
        assert frame.columns == ["topic", "partition", "key", "value", "headers"]
        assert dict(frame.dtypes) == {
            "topic": "string",
            "partition": "int",
            "key": "binary",
            "value": "binary",
            "headers": "array<struct<key:string,value:binary>>",
        }
        assert frame.where(F.col("topic") == F.lit(delivery.INPUT_TOPIC)).count() == 0


def test_input_is_spread_only_if_asked(spark, sf001):
    path = f"{sf001}/booking_records.parquet"
    df = read_envelopes(spark, path)
    assert spread_by_position(df) is df
    spread = read_envelopes(spark, path, 6)
    assert spread.rdd.getNumPartitions() == 6
    spark.conf.set(INPUT_PARTITIONS, "5")
    try:
        assert read_envelopes(spark, path).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
    assert sorted(map(tuple, spread.select("topic", "partition", "offset").collect())) == sorted(
        map(tuple, df.select("topic", "partition", "offset").collect())
    )


def test_settings_for_large_inputs():
    conf = settings_for(100 * 2**40, 4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 102400
    assert int(settings_for(100 * 2**40, 4000, shuffled_bytes=2**40)["spark.sql.shuffle.partitions"]) == 8000
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(settings_for(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 16


def test_stream_partitions_follow_the_state():
    assert int(stream_settings_for(8 * 2**40, 1000)["spark.sql.shuffle.partitions"]) == 4096
    conf = stream_settings_for(1 << 30, 1000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 1000
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]


class CapturingKafkaSink(KafkaRecordSink):
    """A Kafka sink that keeps what it would send instead of sending it."""

    def __init__(self):
        super().__init__("unused:9092")
        self.sent = []

    def send(self, frame):
        self.sent.extend(frame.collect())


def test_a_job_can_write_through_the_kafka_sink(spark, sf001):
    import brute
    import model
    from bouncer.plans.jobs import JobSinks, booking_records, run_delivery_job
    from bouncer.plans.workspace import run_folder
    from bouncer.sources.sinks import OutcomeLog

    sink = CapturingKafkaSink()
    root = run_folder(spark, "test-kafka-sink")
    sinks = JobSinks(sink, OutcomeLog(f"{root}/outcomes", delivery.RESULT_SCHEMA))
    run_delivery_job(booking_records(spark, sf001), delivery.delivery_rules(), 2048, sinks)
    exp = model.routed_job(brute.load(sf001, "booking_records"), 2048)
    by_topic = {}
    for r in sink.sent:
        by_topic[r.topic] = by_topic.get(r.topic, 0) + 1
    want = {}
    for outcome, _, _, _, _, topic, _ in exp.values():
        if outcome == "kept":
            want[delivery.OUTPUT_TOPIC] = want.get(delivery.OUTPUT_TOPIC, 0) + 1
        elif outcome == "failed":
            want[topic] = want.get(topic, 0) + 1
    assert by_topic == want
