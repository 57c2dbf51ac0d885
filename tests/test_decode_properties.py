"""Random JSON values decode the same in Spark and in the plain-Python model."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from bouncer.operators.decode import decode_records
from bouncer.plans.delivery import DELIVERY_SCHEMA

KEYS = ["deliveryId", "truckId", "numberOfTires", "destination"]
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
scalars = st.one_of(
    st.none(),
    text,
    st.integers(min_value=-(10**15), max_value=10**15),
    st.integers(min_value=-(2**31) - 2, max_value=2**31 + 2),
    st.booleans(),
)
tires = st.one_of(scalars, st.floats(allow_nan=False, allow_infinity=False, width=32))
nested = st.one_of(st.lists(scalars, max_size=2), st.dictionaries(text, scalars, max_size=2))
field_value = st.one_of(scalars, nested)
key_name = st.one_of(st.sampled_from(KEYS + ["DeliveryId", "notes", "slot"]), text)
pairs = st.lists(
    st.tuples(key_name, field_value).map(lambda kv: (kv[0], kv[1])) | st.tuples(st.just("numberOfTires"), tires),
    max_size=7,
)


@st.composite
def values(draw):
    items = draw(pairs)
    space = draw(st.sampled_from(["", " ", "\n  ", "\t"]))
    body = ("," + space).join(json.dumps(k) + space + ":" + space + json.dumps(v) for k, v in items)
    doc = "{" + space + body + space + "}"
    shape = draw(st.sampled_from(["object", "object", "object", "truncated", "trailing", "array", "scalar"]))
    if shape == "truncated" and len(doc) > 1:
        doc = doc[: draw(st.integers(min_value=1, max_value=len(doc) - 1))]
    elif shape == "trailing":
        doc = doc + draw(st.sampled_from([" //resent", "\n", " {}", "x"]))
    elif shape == "array":
        doc = "[" + doc + "]"
    elif shape == "scalar":
        doc = json.dumps(draw(scalars))
    return doc.encode("utf-8")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(batch=st.lists(values(), min_size=50, max_size=80))
def test_random_values_decode_like_the_model(spark, batch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(batch)], "i int, value binary")
    for r in decode_records(df, DELIVERY_SCHEMA).collect():
        status, reason, payload = model.decode(batch[r.i])
        got = None if r.payload is None else r.payload.asDict()
        assert (r.decode_status, r.decode_reason, got) == (status, reason, payload), batch[r.i]
