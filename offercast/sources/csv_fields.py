"""A strict parser for CSV records, in which every file has its own header.

The parser never fails on a bad record. It marks it ``malformed``, so that the caller can choose
between stopping and setting the record aside. It uses built-in expressions only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    nullif,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from offercast.operators.sliced import SlicedFrame
from offercast.sources.lines import is_blank

# A field: quoted with inner quotes doubled, or bare. Possessive, so that length costs no stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def headers(lines: DataFrame, stands_for: Column | int = 1) -> DataFrame:
    """Per ``file_name``: the ``header_id`` and ``titles`` of its first line that is not blank.

    ``titles`` is null if that line cannot be read. ``records`` counts the lines that follow it.
    A row may be the first of several lines that are not blank; it then ``stands_for`` so many.
    """
    return (
        lines.where(~is_blank())
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line", "line_id").alias("line"),
            (F.sum(lit(stands_for)) - 1).alias("records"),
        )
        .withColumn(
            "titles", transform(_split(), lambda title: coalesce(title, lit("")))
        )
        .drop("line")
    )


def find_column_index(title: str) -> Column:
    """The index of a title among a header's ``titles``; null unless it is there exactly once."""
    times = size("titles") - size(array_remove("titles", title))
    return when(times == 1, array_position("titles", title).cast("int") - 1)


def build_layout(places: Mapping[str, Column], required: Sequence[str]) -> Column:
    """From a header, what ``with_fields`` needs: the place of each field, and the header's width.

    The width is null if a ``required`` field has no place.
    """
    is_usable = array_min(array(*(places[name].isNotNull() for name in required)))
    at = struct(*(place.alias(name) for name, place in places.items()))
    return struct(when(is_usable, size("titles")).alias("width"), at.alias("at"))


def with_fields(records: DataFrame, keep_quoted_empty: bool = False) -> DataFrame:
    """Replace each record's ``layout`` by ``malformed`` and the text fields of its ``line``.

    A record is malformed if a quoted field is left open or goes on after its closing quote, if it
    has more fields than its header, or if the header is unusable; its fields are then null. Empty
    and missing fields are null, except that ``""`` can be kept as the empty text.
    """

    def field(name: str) -> Column:
        text = when(~col("malformed"), get("_fields", col("layout.at")[name]))
        return text if keep_quoted_empty else nullif(text, lit(""))

    fits = col("_fields").isNotNull() & (size("_fields") <= col("layout.width"))
    return (
        records.withColumn("_fields", _split())
        .withColumn("malformed", ~fits.eqNullSafe(True))
        .withColumns(
            {name: field(name) for name in records.select("layout.at.*").columns}
        )
        .drop("layout", "_fields")
    )


def parse_csv_lines(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Skip blank lines and headers, and add ``row_id``, ``malformed`` and the named fields.

    ``row_id`` counts the records from 0 within each file, malformed ones included.
    """
    of_file = build_layout(
        {name: find_column_index(name) for name in names}, names
    ).alias("layout")
    return with_fields(
        SlicedFrame.of(lines.where(~is_blank()), ["file_name"], ["line_id"])
        .row_number("row_id")
        .lookup(headers(lines).select("file_name", of_file))
        .rows.where(col("row_id") > 1)
        .withColumn("row_id", col("row_id") - 2)
    )


def _split() -> Column:
    """The unquoted fields of ``line``, bare empty ones as null; null if a field is not whole."""

    def unquote(field: Column) -> Column:
        inner = field.substr(lit(2), length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).when(field != "", field)

    closed = concat("line", lit(","))
    fields = regexp_extract_all(closed, lit(f"({_FIELD_PATTERN}),"))
    return when(
        closed.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"), transform(fields, unquote)
    )
