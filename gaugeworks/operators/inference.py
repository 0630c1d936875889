"""Schema inference and parsing for JSON records without a declared schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gaugeworks.functions import reading_json

# Maps each inferred JSON type to the variant schema prefixes it accepts.
_JSON_TYPES = {
    "long": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "struct": ("OBJECT",),
    "string": ("STRING",),
}

_JSON_NUMBER = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"

_MAX_FIELDS = 2_000


def infer_field_types(files: DataFrame, json_col: str = "file_text") -> DataFrame:
    """Infer the type of each top-level field in a column of JSON arrays.

    Fields with conflicting types fall back to 'string'. The per-type counts show how few
    mismatched values can cause a schema inferred at training time to differ from the one
    declared for serving.
    """
    variant_type = F.substring_index(
        F.substring_index(F.schema_of_variant("value"), "<", 1), "(", 1
    )
    type_counts = (
        _explode_field_values(files, json_col)
        .groupBy("field_name", variant_type.alias("kind"))
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    non_null_count = count_where(F.col("kind") != "VOID")
    match_counts = {
        name: count_where(F.col("kind").isin(*prefixes))
        for name, prefixes in _JSON_TYPES.items()
    }
    candidate_types = (
        F.when((count == non_null_count) & (non_null_count > 0), name)
        for name, count in match_counts.items()
    )
    return type_counts.groupBy("field_name").agg(
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
        match_counts["double"].alias("number_values"),
        match_counts["string"].alias("string_values"),
        (non_null_count - match_counts["double"] - match_counts["string"]).alias(
            "other_values"
        ),
    )


def parse_with_inferred_schema(
    files: DataFrame, json_col: str = "file_text"
) -> DataFrame:
    """Explode a column of JSON arrays, replacing it with each object's `element_no` and `record` struct.

    The struct has one field per top-level key, typed by running `infer_field_types` on the whole input.
    Non-string values in a string field are kept as JSON text. Input that isn't an array of objects
    produces no rows.
    """
    field_types = dict(
        infer_field_types(files, json_col)
        .select("field_name", "inferred_type")
        .take(_MAX_FIELDS + 1)
    )
    if len(field_types) > _MAX_FIELDS:
        raise ValueError(
            f"over {_MAX_FIELDS} field names are too many for columns; see infer_field_types"
        )
    nested_types = _infer_nested_types(
        files,
        json_col,
        [name for name, dtype in field_types.items() if dtype in ("array", "struct")],
    )

    def cast_field(name: str) -> Column:
        value = F.col("record")[name]
        return (
            F.parse_json(value).try_cast(nested_types[name])
            if name in nested_types
            else value.cast(field_types[name])
        ).alias(name)

    elements = F.posexplode(
        reading_json.parse_untyped_array(F.col(json_col), "string")
    ).alias("element_no", "record")
    return (
        files.select("*", elements)
        .drop(json_col)
        .withColumn("record", F.struct(*map(cast_field, sorted(field_types))))
    )


def unpivot_records(records: DataFrame) -> DataFrame:
    """Unpivot the output of `parse_with_inferred_schema` into one row per non-null value.

    Each value goes in `number_value`, `text_value` or `nested_json`. Strings that are valid JSON numbers
    are treated as numbers, so one non-numeric string doesn't hide a column's numeric values.
    """
    fields = records.schema["record"].dataType.fields
    # Field names may differ only in case, so reference columns by position.
    passthrough_cols = records.drop("record").columns
    flattened = records.select(*passthrough_cols, "record.*").toDF(
        *passthrough_cols, *(f"_{i}" for i in range(len(fields)))
    )
    cells = F.array(
        *(_build_cell_struct(field, F.col(f"_{i}")) for i, field in enumerate(fields))
    )
    cell_schema = "field_name string, inferred_type string, number_value double, text_value string, nested_json string"
    return flattened.select(
        *passthrough_cols,
        F.inline(F.array_compact(cells.cast(f"array<struct<{cell_schema}>>"))),
    )


def _build_cell_struct(field: StructField, value: Column) -> Column:
    dtype = field.dataType.typeName()
    number_value = F.lit(None)
    text_value = F.lit(None)
    nested_json = F.lit(None)
    if dtype in ("long", "double"):
        number_value = value.cast("double")
    elif dtype in ("array", "struct"):
        nested_json = F.to_json(value)
    else:
        raw_text = value.cast("string")
        number_value = F.when(raw_text.rlike(_JSON_NUMBER), raw_text.try_cast("double"))
        text_value = F.when(number_value.isNull(), raw_text)
    return F.when(
        value.isNotNull(),
        F.struct(
            F.lit(field.name), F.lit(dtype), number_value, text_value, nested_json
        ),
    )


def _infer_nested_types(
    files: DataFrame, json_col: str, field_names: list[str]
) -> dict[str, str]:
    """Infer full DDL types for array and struct fields. Nested values with conflicting types remain variants."""
    if not field_names:
        return {}
    grouped = (
        _explode_field_values(files, json_col)
        .filter(F.col("field_name").isin(field_names))
        .groupBy("field_name")
    )
    replacements = {"OBJECT<": "STRUCT<", "VOID": "STRING"}
    return {
        name: re.sub(
            r"`[^`]*`|OBJECT<|VOID(?=[,>])",
            lambda match: replacements.get(match[0], match[0]),
            schema,
        )
        for name, schema in grouped.agg(F.schema_of_variant_agg("value")).collect()
    }


def _explode_field_values(files: DataFrame, json_col: str) -> DataFrame:
    records = files.select(
        F.explode(reading_json.parse_untyped_array(F.col(json_col))).alias("record")
    )
    return records.select(F.explode("record").alias("field_name", "value"))
