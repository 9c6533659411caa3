"""Read text files as numbered lines and parse JSON Lines strictly.

The parser flags invalid lines as ``malformed`` instead of raising, so the caller can either fail
or quarantine them. It uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    forall,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    schema_of_variant,
    size,
    split,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from offercast.operators.scratch import materialize
from offercast.operators.sliced import running_total
from offercast.operators.small_tables import LARGE_BROADCAST_BYTES, is_small
from offercast.sources.schemas import TEXT, make_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

_SPLIT_KEYS = ["file_path", "file_block_start"]


def scan_lines(spark: SparkSession, path: str, keep_ends: bool = False) -> DataFrame:
    """Read each ``line`` with its ``file_name`` and the metadata required by ``with_line_ids``.

    Lines end with CR, LF or CRLF. With ``keep_ends``, the terminator is retained, and an
    unterminated final line gets LF.
    """
    line = col("value")
    if keep_ends:
        line = explode(split(concat(line, lit("\n")), r"(?<=\r)(?!\n)"))
    metadata_cols = (
        col("_metadata")[name].alias(name) for name in (*_SPLIT_KEYS, "file_name")
    )
    text_df = spark.read.text(path, lineSep="\n" if keep_ends else None)
    lines_df = text_df.select(*metadata_cols, line.alias("line"))
    return lines_df.withColumn("tick", monotonically_increasing_id())


@dataclass(frozen=True)
class FileSplits:
    """Statistics for text input splits: one row per split, with its line count as ``size``.

    ``placed`` has the rows of ``stored`` plus ``shift``, the offset from ``tick`` to ``line_id``.
    """

    stored: DataFrame
    placed: DataFrame

    @classmethod
    def count(
        cls, scanned_df: DataFrame, *extra_aggs: Column, first_id: int = 0
    ) -> FileSplits:
        """Compute counts and ``extra_aggs`` in one pass over materialized ``scan_lines`` output."""
        count_aggs = F.max("tick").alias("last"), F.count("*").alias("size")
        stats_df = materialize(
            scanned_df.groupBy(*_SPLIT_KEYS).agg(*count_aggs, *extra_aggs)
        )
        cumulative_df = running_total(
            stats_df, "lines_so_far", col("size"), _SPLIT_KEYS
        )
        offset = first_id - 1 + col("lines_so_far") - col("last")
        return cls(stats_df, cumulative_df.withColumn("shift", offset))

    def number(self, scanned_df: DataFrame) -> DataFrame:
        """Add ``line_id`` to the lines that were passed to ``count``."""
        offsets_df = self.placed.select(*_SPLIT_KEYS, "shift")
        if is_small(self.stored.select(*_SPLIT_KEYS, "last"), LARGE_BROADCAST_BYTES):
            offsets_df = broadcast(offsets_df)
        line_id = col("tick") + col("shift")
        numbered_df = scanned_df.join(offsets_df, _SPLIT_KEYS).withColumn(
            "line_id", line_id
        )
        return numbered_df.drop("file_block_start", "tick", "shift")


def with_line_ids(scanned_df: DataFrame, first_id: int = 0) -> DataFrame:
    """Add ``line_id`` to a materialized DataFrame with one row per ``scan_lines`` row.

    Ids are consecutive across files in name order, regardless of how Spark splits them. They are
    derived from cumulative per-split counts, which avoids shuffling the lines themselves.
    """
    return FileSplits.count(scanned_df, first_id=first_id).number(scanned_df)


def read_lines(spark: SparkSession, path: str, first_id: int = 0) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line``."""
    lines_df = with_line_ids(materialize(scan_lines(spark, path)), first_id)
    return lines_df.select("line_id", "file_name", "line")


def is_blank() -> Column:
    return trim("line") == ""


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines and parse the rest with ``with_json_fields``."""
    return with_json_fields(lines_df.where(~is_blank()), schema)


def with_json_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line``, adding the fields of ``schema`` and a ``malformed`` flag.

    A line is malformed unless it is exactly one JSON object whose known fields have their
    declared types; its fields are then null. Missing fields are null and unknown ones are ignored.

    ``from_json`` alone is too lenient in two ways. It coerces any value to text for a string field,
    so those fields are read as variants and type-checked. It also ignores trailing content after
    the first object, so the line is parsed inside an array, between two sentinels that are derived
    from its hash to prevent spoofing.
    """
    element_schema = make_schema(
        _seal=TEXT,
        **{field.name: _strings_to_variants(field.dataType) for field in schema},
    )
    sentinel = xxhash64("line").cast("string")
    sentinel_json = concat(lit('{"_seal":'), sentinel, lit("}"))
    wrapped_json = concat(
        lit('{"items":['),
        concat_ws(",", sentinel_json, "line", sentinel_json),
        lit("]}"),
    )
    parsed = from_json(
        wrapped_json,
        make_schema(items=ArrayType(element_schema), error=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    items = col("_parsed.items")
    record = get(items, 1)
    is_valid = col("_parsed.error").isNull() & (size(items) == 3) & record.isNotNull()
    is_valid &= (get(items, 0)["_seal"] == sentinel) & (
        get(items, 2)["_seal"] == sentinel
    )
    for field in schema:
        is_valid &= _has_type(record[field.name], field.dataType)

    typed_cols = {
        f.name: when(~col("malformed"), record[f.name].cast(f.dataType)) for f in schema
    }
    return (
        lines_df.withColumn("_parsed", parsed)
        .withColumn("malformed", ~is_valid.eqNullSafe(True))
        .withColumns(typed_cols)
        .drop("_parsed")
    )


def _strings_to_variants(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return value.isNull() | forall(
            value, lambda item: _has_type(item, data_type.elementType)
        )
    if isinstance(data_type, StringType):
        return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")
    return lit(True)
