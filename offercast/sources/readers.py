"""Read Parquet, JSON Lines or CSV input with a declared schema.

The format is detected from the file extension. These readers fail on malformed lines; the jobs in
``offercast.jobs.ingest`` quarantine them instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    count_if,
    get,
    json_object_keys,
    lit,
    regexp_replace,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from offercast.operators.scratch import materialize
from offercast.operators.sliced import number_rows
from offercast.operators.small_tables import LARGE_BROADCAST_BYTES, broadcast_if_small
from offercast.sources import csv_fields, csv_records, filesystem, lines, schemas
from offercast.sources.csv_records import MAX_RECORD_LINES

_FORMATS = {
    "parquet": "parquet",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "csv": "csv",
}
_KEY_KINDS = _NAMED, _INDEX, _POSITION = "named", "index", "position"


class InputError(ValueError):
    """Raised when an input is missing declared columns or contains a malformed line."""


def read_input(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read a file, directory or glob pattern, returning exactly the columns of ``schema``.

    Row order is only implicit in text files, so JSON Lines events get their line number as ``seq``,
    and CSV rows without a key get their position as ``row_id``. Both are zero-based.
    A CSV record is one line unless ``multiline`` allows line breaks in quoted fields, in which case
    records longer than ``max_record_lines`` are malformed.
    """
    input_format = file_format(spark, path)
    if input_format != "csv":
        return (_read_json_lines if input_format == "json" else read_table)(
            spark, path, schema
        )
    records_df = read_csv_records(spark, path, schema, multiline, max_record_lines)
    _reject_malformed(records_df, path)
    return records_df.select(*schema.names)


def read_csv_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = False,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Parse CSV into the columns of ``schema`` plus ``file_name``, ``line_id`` and ``malformed``.

    Each file has its own header and key source. ``row_id`` comes from the column of that name,
    falling back to an unnamed first column (the index written by DataFrame libraries), and then to
    the record's position across all files in name order. Records that have a key are not shuffled.

    Integers formatted like 1.0 are accepted, since those libraries write them for columns with
    missing values. Other text in a numeric column becomes null. It also makes the record malformed
    if it is in the key or spans lines; the latter means two stray quotes have merged the records
    between them. Malformed records retain their raw text in ``line``.

    Raises:
        InputError: A file is missing a column, or keys conflict across files: unkeyed records
            follow keyed ones, or an index or position collides with another file's id.
    """
    raw_df, headers_df = csv_records.read_records(
        spark, path, multiline, max_record_lines
    )
    data_cols = schemas.without(schema, "row_id").names
    files_df = materialize(headers_df.withColumn("key_kind", _key_kind()))
    key_kind_counts = _validate_headers(files_df, data_cols, path)

    key_kind = col("key_kind")
    key_index = when(key_kind == _NAMED, csv_fields.find_column_index("row_id")).when(
        key_kind == _INDEX, 0
    )
    column_indices = {
        name: csv_fields.find_column_index(name) for name in data_cols
    } | {"row_id": key_index}
    layout = csv_fields.build_layout(column_indices, data_cols).alias("layout")
    layouts_df = files_df.select("file_name", "header_id", key_kind, layout)
    parsed_df = csv_fields.with_fields(
        raw_df.where(~lines.is_blank() | col("is_cut"))
        .join(broadcast_if_small(layouts_df, LARGE_BROADCAST_BYTES), "file_name")
        .where(col("line_id") > col("header_id"))
        .withColumn("layout", when(~col("is_cut"), col("layout"))),
        keep_quoted_empty=True,
    )
    typed_cols = {name: _cast_field(name, schema[name].dataType) for name in data_cols}
    typed_cols["row_id"] = _cast_field("row_id", schemas.LONG)
    is_malformed = (
        col("malformed") | (key_kind != _POSITION) & typed_cols["row_id"].isNull()
    )
    for name in data_cols:
        is_malformed |= typed_cols[name].isNull() & col(name).rlike(
            r"[\r\n]"
        ).eqNullSafe(True)
    records_df = materialize(
        parsed_df.withColumns(typed_cols | {"malformed": is_malformed})
        .withColumn("line", when(col("malformed"), col("line")))
        .select(
            "row_id", *data_cols, "file_name", "line_id", "malformed", "line", key_kind
        )
    )
    if _POSITION in key_kind_counts:
        numbered_df = number_rows(
            records_df.where(key_kind == _POSITION), "row_id", ["line_id"]
        )
        records_df = records_df.where(key_kind != _POSITION).unionByName(numbered_df)
    if len(key_kind_counts) > 1 or key_kind_counts.get(_INDEX, 0) > 1:
        _reject_duplicate_ids(records_df, path)
    return records_df.drop("key_kind")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, raising on missing columns instead of filling them with nulls."""
    df = spark.read.parquet(path)
    _reject_missing_columns(
        path, [name for name in schema.names if name not in df.columns]
    )
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_delivery(
    spark: SparkSession,
    path: str,
    schema: StructType,
    first_position: int | None = None,
) -> DataFrame:
    """Read raw lines from a table of already numbered lines or from text files.

    Lines of text files are numbered from ``first_position``, in the first column of ``schema``.
    It must be given explicitly, since lines reusing earlier positions would look like redeliveries.
    """
    if file_format(spark, path) == "parquet":
        return read_table(spark, path, schema)
    if first_position is None:
        raise InputError(
            f"{path} holds text files, so the position of their first line is needed"
        )
    numbered_df = lines.read_lines(spark, path, first_position)
    return numbered_df.withColumnRenamed("line_id", schema.names[0]).select(
        *schema.names
    )


def file_format(spark: SparkSession, path: str) -> str:
    """Detect 'parquet', 'json' or 'csv' from a file's extension, ignoring compression suffixes."""
    file_name = filesystem.first_data_file(spark, path)
    if file_name is None:
        raise InputError(f"no files at {path}")
    extensions = reversed(file_name.lower().split(".")[1:])
    return next((_FORMATS[ext] for ext in extensions if ext in _FORMATS), "parquet")


def _read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse lines during the scan and materialize them once, adding line ids only when needed."""
    data_schema = schemas.without(schema, "seq")
    scanned_df = lines.scan_lines(spark, path)
    parsed_df = lines.with_json_fields(scanned_df, data_schema)
    malformed_or_null = when(~lines.is_blank(), col("malformed"))
    records_df = materialize(
        parsed_df.withColumn("malformed", malformed_or_null).drop("line")
    )

    count_aggs = (
        count_if("malformed"),
        *map(F.count, ("malformed", *data_schema.names)),
    )
    malformed_count, record_count, *non_null_counts = records_df.agg(
        *count_aggs
    ).first()
    if malformed_count or "seq" in schema.names:
        records_df = lines.with_line_ids(records_df)
    if malformed_count:
        _reject_malformed(records_df, path)

    def is_missing(name: str) -> bool:
        return scanned_df.where(
            array_contains(json_object_keys("line"), name)
        ).isEmpty()

    all_null_cols = [
        name
        for name, count in zip(data_schema.names, non_null_counts, strict=True)
        if not count
    ]
    _reject_missing_columns(
        path, [name for name in all_null_cols if record_count and is_missing(name)]
    )
    return (
        records_df.where("NOT malformed")
        .withColumnRenamed("line_id", "seq")
        .select(*schema.names)
    )


def _key_kind() -> Column:
    """Determine the source of a file's ``row_id`` from its header."""
    when_named = when(array_contains("titles", "row_id"), _NAMED)
    return when_named.when(get("titles", 0) == "", _INDEX).otherwise(_POSITION)


def _validate_headers(
    files_df: DataFrame, required_cols: list[str], path: str
) -> dict[str, int]:
    """Check that headers are compatible and return the number of non-empty files per key kind."""
    missing_cols = array_except(
        lit(required_cols), coalesce("titles", array().cast("array<string>"))
    )
    invalid_file = when(
        size(missing_cols) > 0,
        struct("header_id", "file_name", missing_cols.alias("absent")),
    )
    key_kind = when(col("records") > 0, col("key_kind"))
    file_key = struct("header_id", "file_name")
    file_count, invalid_file, first_keyed, last_unkeyed, *key_kind_counts = (
        files_df.agg(
            F.count("*"),
            F.min(invalid_file),
            F.min(when(key_kind != _POSITION, file_key)),
            F.max(when(key_kind == _POSITION, file_key)),
            *(count_if(key_kind == name) for name in _KEY_KINDS),
        ).first()
    )
    _reject_missing_columns(path, [] if file_count else required_cols)
    if invalid_file:
        _reject_missing_columns(invalid_file.file_name, invalid_file.absent)
    if first_keyed and last_unkeyed and first_keyed < last_unkeyed:
        raise InputError(
            f"{last_unkeyed.file_name} has no row_id but follows {first_keyed.file_name}, which "
            "has one, so the positions of its records are ambiguous"
        )
    return {
        name: count
        for name, count in zip(_KEY_KINDS, key_kind_counts, strict=True)
        if count
    }


def _reject_duplicate_ids(records_df: DataFrame, path: str) -> None:
    """Raise if files share a ``row_id``, which can happen as each export restarts its index."""
    first_file = F.min("file_name").alias("one")
    last_file = F.max("file_name").alias("other")
    files_by_id_df = (
        records_df.dropna(subset="row_id").groupBy("row_id").agg(first_file, last_file)
    )
    if duplicate := files_by_id_df.where("one != other").orderBy("row_id").first():
        raise InputError(
            f"{path} gives row_id {duplicate.row_id} to records of {duplicate.one} and {duplicate.other}"
        )


def _cast_field(name: str, data_type: DataType) -> Column:
    text = (
        regexp_replace(name, r"\.0*$", "")
        if isinstance(data_type, IntegralType)
        else col(name)
    )
    return text.try_cast(data_type)


def _reject_malformed(records_df: DataFrame, path: str) -> None:
    malformed_df = records_df.where("malformed")
    count, first = malformed_df.agg(
        F.count("*"), F.min(struct("line_id", "file_name"))
    ).first()
    if count:
        raise InputError(
            f"{path} has {count} malformed line(s); the first is line {first.line_id + 1} of the "
            f"input, in {first.file_name}. Ingest the files first to set such lines aside."
        )


def _reject_missing_columns(path: str, missing_cols: list[str]) -> None:
    if missing_cols:
        raise InputError(
            f"{path} lacks the declared column(s) {', '.join(missing_cols)}"
        )
