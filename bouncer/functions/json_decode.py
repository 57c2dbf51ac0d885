"""Strict decoding of JSON record values into typed payload columns.

Every rule here is a JVM-side column expression. Values are parsed by
``from_json`` with the typed schema first. That parse settles almost every
row: when it reports no corrupt record and no string field begins with ``{``
or ``[``, every field had an acceptable JSON type. The few other rows are
parsed again into a struct whose fields are all ``VARIANT``; the variant
keeps each field's JSON type, so the type rules (an integer field must hold a
JSON integer in range, a string field must not hold an object or array) and
last-value-wins for a repeated field hold exactly. Unknown fields are ignored
and text after the closing brace is ignored, which is how ``from_json`` reads
an object.

Either parse normalises a bare number that it reads into a string field
(``1.50`` becomes ``1.5``). Where a string field may hold one, the value is
parsed once more with all its numbers quoted and marked, which keeps their characters.

Statuses:

``tombstone``  the value is NULL, or the text ``null`` with optional white space
``failed``     see :data:`DECODE_REASONS`
``decoded``    a JSON object whose known fields all have acceptable types
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

DECODED = "decoded"
TOMBSTONE = "tombstone"
FAILED = "failed"

# Why a value failed to decode, in the order the checks apply.
DECODE_REASONS = ("invalid_utf8", "blank", "not_json", "not_object", "wrong_type")

# JSON white space: space, tab, line feed, carriage return.
_WS = "[ \\t\\n\\r]"
_TOMBSTONE_TEXT = f"^{_WS}*null{_WS}*$"
_BLANK_TEXT = f"^{_WS}*$"
_FIRST_CHAR = f"^{_WS}*(.)"

_CORRUPT = "_corrupt_value"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

# A number together with all that precedes it since the last one: whole strings, and characters that begin neither.
_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'
# Can't occur in the text of a JSON string, where it has to be escaped.
_MARK = "\x01"

_PARSE_OPTIONS_NO_CORRUPT = {k: v for k, v in _PARSE_OPTIONS.items() if k != "columnNameOfCorruptRecord"}

SUPPORTED_TYPES = (StringType(), IntegerType(), LongType(), BooleanType(), DoubleType())


def _variant_schema(schema: StructType) -> StructType:
    fields = [StructField(f.name, VariantType(), True) for f in schema.fields]
    return StructType(fields + [StructField(_CORRUPT, StringType(), True)])


def _check_schema(schema: StructType) -> None:
    for f in schema.fields:
        if f.dataType not in SUPPORTED_TYPES:
            raise TypeError(f"field {f.name}: type {f.dataType.simpleString()} is not supported")
        if f.name == _CORRUPT:
            raise ValueError(f"field name {_CORRUPT} is reserved")


def _kind(v: Column) -> Column:
    """The JSON type of a variant field; NULL when the field is absent."""
    return F.when(v.isNotNull(), F.schema_of_variant(v))


def field_problem(v: Column, data_type: DataType) -> Column:
    """TRUE when the JSON value in variant ``v`` cannot become ``data_type``.

    Absent fields and JSON null are never a problem: they decode to NULL.
    """
    kind = _kind(v)
    present = v.isNotNull() & (kind != F.lit("VOID"))
    if isinstance(data_type, StringType):
        bad = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    elif isinstance(data_type, IntegerType):
        bad = (kind != F.lit("BIGINT")) | F.try_variant_get(v, "$", "int").isNull()
    elif isinstance(data_type, LongType):
        bad = kind != F.lit("BIGINT")
    elif isinstance(data_type, BooleanType):
        bad = kind != F.lit("BOOLEAN")
    elif isinstance(data_type, DoubleType):
        bad = ~(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"))
    else:  # guarded by _check_schema
        raise TypeError(data_type)
    return present & bad


def field_value(v: Column, data_type: DataType) -> Column:
    """The typed value of a variant field whose type has been checked."""
    if isinstance(data_type, StringType):
        return v.cast("string")
    return F.try_variant_get(v, "$", data_type.simpleString())


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse text into a struct of VARIANT fields plus a corrupt-record field."""
    return F.from_json(text, _variant_schema(schema), _PARSE_OPTIONS)


def parse_typed(text: Column, schema: StructType) -> Column:
    """Parse text into the typed struct plus a corrupt-record field."""
    typed = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType(), True)])
    return F.from_json(text, typed, _PARSE_OPTIONS)


def needs_variant(typed: Column, schema: StructType) -> Column:
    """TRUE when the typed parse cannot settle a row on its own: it reported a
    corrupt record (which a repeated field can cause even when its last value
    is fine), or a string field holds text that may have been an object or array."""
    suspect = typed.getField(_CORRUPT).isNotNull()
    for f in schema.fields:
        if isinstance(f.dataType, StringType):
            v = typed.getField(f.name)
            suspect = suspect | F.coalesce(v.startswith("{") | v.startswith("["), F.lit(False))
    return typed.isNotNull() & suspect


def decode_columns(value: Column, schema: StructType) -> dict[str, Column]:
    """Expressions that decode a binary JSON value against ``schema``.

    Returns the expressions for ``text`` and the typed parse ``typed``;
    callers materialise them once, then :func:`variant_column` for the rows
    that need it, then apply :func:`status_columns` (see
    :func:`bouncer.operators.decode.decode_records`).
    """
    _check_schema(schema)
    text = value.cast("string")
    return {"text": text, "typed": parse_typed(text, schema)}


def variant_column(text: Column, typed: Column, schema: StructType) -> Column:
    """The VARIANT parse, only for rows the typed parse cannot settle."""
    return F.when(needs_variant(typed, schema), parse_object(text, schema))


def exact_numbers(text: Column, typed: Column, schema: StructType) -> Column:
    """The string fields of a value whose numbers are marked (see :func:`exact_text`).

    NULL where no string field can hold a number. The typed parse tells, unless it
    reported a corrupt record: then its fields may be missing."""
    names = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    if not names:
        return F.lit(None).cast("struct<_none:string>")
    suspect = typed.getField(_CORRUPT).isNotNull()
    for name in names:
        suspect = suspect | F.coalesce(F.left(typed.getField(name), F.lit(1)).isin(*"-0123456789"), F.lit(False))
    marked = F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')
    texts = StructType([StructField(name, StringType()) for name in names])
    return F.when(typed.isNotNull() & suspect, F.from_json(marked, texts, _PARSE_OPTIONS_NO_CORRUPT | {"allowUnquotedControlChars": "true"}))


def exact_text(value: Column, marked: Column) -> Column:
    """``value``, or the characters of the number that it was read from."""
    return F.when(F.startswith(marked, F.lit(_MARK)), F.substring(marked, 2, 2**31 - 1)).otherwise(value)


def valid_json_root(text: Column, first_char: Column) -> Column:
    """TRUE when ``text`` is one valid JSON value (trailing text ignored).

    ``try_parse_json`` rejects an object with a repeated key, which JSON
    allows, so an array root is also accepted when a strict parse into an
    array of (raw text) elements succeeds; that parse does not look at keys."""
    as_array = F.from_json(text, "array<string>", _PARSE_OPTIONS_NO_CORRUPT)
    return F.try_parse_json(text).isNotNull() | ((first_char == F.lit("[")) & as_array.isNotNull())


def repeats_nested_name(text: Column, first_char: Column) -> Column:
    """TRUE when ``text`` is an object that only the VARIANT parse rejects.

    That parse doesn't allow a repeated name in a nested object. It only looks
    into known fields, and none of those may hold an object."""
    as_map = F.from_json(text, "map<string,string>", _PARSE_OPTIONS_NO_CORRUPT)
    return (first_char == F.lit("{")) & as_map.isNotNull()


def status_columns(
    value: Column, text: Column, typed: Column, parsed: Column, numbers: Column, schema: StructType
) -> dict[str, Column]:
    """Status, failure reason and typed payload from the materialised parses.

    ``parsed`` is the VARIANT parse where the typed parse ``typed`` could not
    settle the row, and ``numbers`` the parse that keeps the text of numbers;
    both are NULL elsewhere.
    """
    valid_utf8 = F.is_valid_utf8(text)
    is_tombstone = value.isNull() | (valid_utf8 & text.rlike(_TOMBSTONE_TEXT))
    blank = text.rlike(_BLANK_TEXT)
    rechecked = parsed.isNotNull()
    unparsed = typed.isNull() | (rechecked & parsed.getField(_CORRUPT).isNotNull())
    wrong_type = F.lit(False)
    for f in schema.fields:
        wrong_type = wrong_type | F.coalesce(field_problem(parsed.getField(f.name), f.dataType), F.lit(False))
    wrong_type = rechecked & wrong_type
    first_char = F.regexp_extract(text, _FIRST_CHAR, 1)
    not_object = (first_char != F.lit("{")) & valid_json_root(text, first_char)

    reason = (
        F.when(is_tombstone, F.lit(None).cast("string"))
        .when(~valid_utf8, F.lit("invalid_utf8"))
        .when(blank, F.lit("blank"))
        .when(unparsed & not_object, F.lit("not_object"))
        .when(unparsed & rechecked & repeats_nested_name(text, first_char), F.lit("wrong_type"))
        .when(unparsed, F.lit("not_json"))
        .when(wrong_type, F.lit("wrong_type"))
    )
    status = (
        F.when(is_tombstone, F.lit(TOMBSTONE))
        .when(reason.isNotNull(), F.lit(FAILED))
        .otherwise(F.lit(DECODED))
    )

    def exact(f: StructField, found: Column) -> Column:
        return (exact_text(found, numbers.getField(f.name)) if isinstance(f.dataType, StringType) else found).alias(f.name)

    from_variant = F.struct(*[exact(f, field_value(parsed.getField(f.name), f.dataType)) for f in schema.fields])
    from_typed = F.struct(*[exact(f, typed.getField(f.name)) for f in schema.fields])
    payload = F.when(status == F.lit(DECODED), F.when(rechecked, from_variant).otherwise(from_typed))
    return {"status": status, "reason": reason, "payload": payload}


def field_kind(v: Column, data_type: DataType) -> Column:
    """How a field appears in a parsed object: ``missing``, ``null_value``,
    ``wrong_type`` or ``valid``."""
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(_kind(v) == F.lit("VOID"), F.lit("null_value"))
        .when(field_problem(v, data_type), F.lit("wrong_type"))
        .otherwise(F.lit("valid"))
    )


def is_object(parsed: Column) -> Column:
    """TRUE when the text parsed as one JSON object (whatever its field types)."""
    return parsed.isNotNull() & parsed.getField(_CORRUPT).isNull()


def json_object_keys_once(text: Column) -> Column:
    """Distinct top-level field names of a JSON object text, NULL otherwise."""
    return F.array_distinct(F.json_object_keys(text))
