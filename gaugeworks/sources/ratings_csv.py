"""Readers for headerless product rating CSVs with positional fields: user, product, rating and epoch seconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import parse_number, parse_whole_number
from gaugeworks.functions.reuse import evaluate_once_per_row

# Read numbers as strings and validate them later, since the CSV parser accepts "5d" or "NaN" as a double.
_RAW_CSV_SCHEMA = (
    "user_id string, product_id string, rating string, epoch_s string, misshapen string"
)

# Quotes are escaped by doubling them; a backslash is an ordinary character.
_CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "columnNameOfCorruptRecord": "misshapen",
}

# The parser fails on a line with this many fields. Only the first four and the comma after them are needed.
_MAX_FIELDS = 20_480
_FIRST_FOUR_FIELDS_PATTERN = r'(?s)\A((?:(?:"(?:[^"]++|"")*+"?+)?+[^,]*+,){4}).*'


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read `user_id`, `product_id`, `rating` and `epoch_s`. Missing or unparsable fields are null.

    Returns one row per line, skipping lines that are empty or contain only spaces.
    """
    return read_ratings_csv_with_corrupt_records(spark, path).drop("raw_line")


def read_ratings_csv_with_corrupt_records(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings like `read_ratings_csv`, keeping the text of each corrupt record in `raw_line`.

    A record is corrupt if it doesn't have exactly four fields, has a rating that isn't a finite
    decimal number, or has a timestamp that isn't an integer.
    """
    line, fields = F.col("value"), F.col("fields")
    safe_line = F.when(F.octet_length(line) < _MAX_FIELDS, line).otherwise(
        F.regexp_replace(line, _FIRST_FOUR_FIELDS_PATTERN, "$1")
    )
    parsed = F.from_csv(
        safe_line, _RAW_CSV_SCHEMA, {**_CSV_OPTIONS, "maxColumns": _MAX_FIELDS}
    )
    lines_df = (
        spark.read.text(path)
        .filter(F.trim(line) != "")
        .select(line, evaluate_once_per_row(parsed).alias("fields"))
    )
    numeric_cols = {
        "rating": parse_number(fields["rating"]),
        "epoch_s": parse_whole_number(fields["epoch_s"]),
    }

    invalid_rating, invalid_timestamp = (
        fields[name].isNotNull() & F.col(name).isNull() for name in numeric_cols
    )
    raw_line = F.when(
        fields["misshapen"].isNotNull() | invalid_rating | invalid_timestamp, line
    ).alias("raw_line")
    return lines_df.withColumns(numeric_cols).select(
        "fields.user_id", "fields.product_id", *numeric_cols, raw_line
    )
