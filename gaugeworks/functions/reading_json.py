"""JSON parsing and serialisation of readings, shared by payloads, history files and topic messages.

Parsing is strict for documents and lenient for fields: input that is not exactly one JSON value
is rejected, while a missing or wrongly typed field becomes null without affecting the others.

`from_json` ignores trailing content after the first value. To detect it, the input is parsed as
the first element of a two-element wrapper array whose second element holds a sentinel. The sentinel
is random, so the input can't forge it and close the wrapper early.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import finite_or_null
from gaugeworks.functions.readings import MEASUREMENTS
from gaugeworks.functions.reuse import bind

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

# Match an event time with "Z" appended, so that timestamps without a time zone default to UTC.
_ZONED_TIME = r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d))Z?\z"

_SENTINEL = secrets.token_hex(8)
_SENTINEL_OBJECT = f'{{"ts":"{_SENTINEL}"}}'


def parse_wrapped_object(text: Column, id_type: str = "int") -> Column:
    """Parse a single JSON object into a wrapper array. `unwrap_value` returns its record, or null if invalid."""
    return _frame(text, _record_type(id_type), _SENTINEL_OBJECT)


def unwrap_value(wrapper: Column) -> Column:
    """Return the wrapped value if the input was exactly one JSON value. Evaluates `wrapper` several times."""
    return F.when(
        (F.size(wrapper) == 2) & F.get(wrapper, 1).cast("string").contains(_SENTINEL),
        F.get(wrapper, 0),
    )


def parse_array(text: Column, id_type: str = "int") -> Column:
    """Parse a single JSON array of objects into records. Return null for any other input."""
    return _parse_object_array(text, _record_type(id_type))


def parse_object_or_array(text: Column) -> Column:
    """Parse like `parse_array`, but treat a single object as a one-element array."""
    singleton = bind(
        parse_wrapped_object(text),
        lambda wrapper: F.when(
            unwrap_value(wrapper).isNotNull(), F.slice(wrapper, 1, 1)
        ),
    )
    return F.when(_starts_with_bracket(text, "{"), singleton).otherwise(
        parse_array(text)
    )


def parse_untyped_array(text: Column, value_type: str = "variant") -> Column:
    """Parse like `parse_array`, but return each record as a map of field name to `value_type` (variant or string)."""
    return _parse_object_array(text, f"map<string, {value_type}>")


def is_json_array(text: Column) -> Column:
    """Check whether `text` is a single JSON array, regardless of element type."""
    return (
        _starts_with_bracket(text, "[")
        & unwrap_value(_frame(text, "string", _SENTINEL_OBJECT)).isNotNull()
    )


def is_blank(text: Column) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def reading_columns(record: Column) -> list[Column]:
    """Extract the six typed reading columns from a parsed record."""
    event_time = F.regexp_extract(F.concat(record["ts"], F.lit("Z")), _ZONED_TIME, 1)
    # Cast via binary to reject non-strings: any variant casts to string, but only a string casts to binary.
    status = record["status"].try_cast("binary").cast("string")
    return [
        record["sensor_id"].alias("sensor_id"),
        *(record[name].alias(name) for name in MEASUREMENTS),
        status.alias("status"),
        event_time.try_cast("timestamp").alias("ts"),
    ]


def encode_reading() -> Column:
    """Serialise the six reading fields as single-line JSON, omitting null and non-finite values."""
    measurements = (finite_or_null(name).alias(name) for name in MEASUREMENTS)
    return F.to_json(
        F.struct("sensor_id", *measurements, "status", "ts"), _WRITE_OPTIONS
    )


def _record_type(id_type: str) -> str:
    """Return the schema for parsing a reading. `reading_columns` casts `status` and `ts` to their final types.

    Declaring `status` as a string would coerce any JSON value to text. Declaring `ts` as a
    timestamp would accept numbers and dates without a time.
    """
    measurements = ", ".join(f"{name}: double" for name in MEASUREMENTS)
    return f"struct<sensor_id: {id_type}, {measurements}, status: variant, ts: string>"


def _frame(text: Column, value_type: str, sentinel_json: str) -> Column:
    wrapped_json = F.concat(
        F.lit("["), F.try_validate_utf8(text), F.lit(f",{sentinel_json}]")
    )
    return F.from_json(wrapped_json, f"array<{value_type}>", _STRICT_JSON)


def _parse_object_array(text: Column, object_type: str) -> Column:
    return bind(
        _frame(text, f"array<{object_type}>", f"[{_SENTINEL_OBJECT}]"),
        lambda wrapper: F.when(
            F.forall(unwrap_value(wrapper), F.isnotnull), unwrap_value(wrapper)
        ),
    )


def _starts_with_bracket(text: Column, bracket: str) -> Column:
    return text.rlike(rf"^\s*\{bracket}")
