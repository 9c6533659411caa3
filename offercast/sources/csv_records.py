"""Split CSV files into records in parallel, allowing line breaks inside quoted fields.

Whether a line break ends a record depends on everything before it in the file. However, at a line
boundary the parser is in one of only two kinds of state: between records, or inside a quoted field.
Each line is therefore a state transition (the ``step`` column) that maps both kinds to the next
state. Transitions compose, which allows a parallel prefix scan: they are composed per chunk of
lines (the ``run`` column), then recursively per chunk of chunks, and a downward pass assigns each
chunk its entry state.

As in Python's ``csv`` module, a quote opens a field only as the field's first character. Anywhere
else it is an ordinary character, so an inch mark cannot merge two lines.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    expr,
    inline,
    lit,
    max_by,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small
from offercast.sources.csv_fields import headers
from offercast.sources.lines import FileSplits, is_blank, scan_lines

# Default limit on lines per record, since each record is assembled in a single task.
MAX_RECORD_LINES = 10_000
# Chunk size: the number of transitions composed into one at each level of the scan.
RUN_LENGTH = 256

# A state is either CLOSED or the id of the open record's first line. In a transition, STILL_OPEN
# means that the previously open record continues.
CLOSED, STILL_OPEN = -1, -2

# Possessive quantifiers avoid stack overflows on long lines.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
_OPENS_QUOTE_PATTERN = rf"\A{_ENDS_IN_QUOTES_PATTERN}"
_STAYS_IN_QUOTES_PATTERN = (
    rf'\A{_QUOTED_TEXT_PATTERN}(?:\z|"[^,]*+,{_ENDS_IN_QUOTES_PATTERN})'
)

_CHUNK_KEYS = ["file_name", "run"]


class RawCsv(NamedTuple):
    """Unparsed CSV ``records``, plus one header row per file from ``csv_fields.headers``."""

    records: DataFrame
    headers: DataFrame


def read_records(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    max_record_lines: int = MAX_RECORD_LINES,
) -> RawCsv:
    """Read each record as ``line``, with its starting ``line_id`` and its file path.

    A record is one line unless ``multiline`` is set. Every input line belongs to exactly one row.
    Records longer than ``max_record_lines`` are split into fragments of that many lines and flagged
    ``is_cut``. A record with an unterminated quote extends to the end of its file.

    The line-counting pass also detects open quotes and captures each split's first line, so headers
    need no second scan unless a record actually spans multiple lines.
    """
    if max_record_lines < 1:
        raise ValueError("max_record_lines must be positive")
    scanned_df = materialize(scan_lines(spark, path, keep_ends=multiline))
    stripped_line = (
        regexp_replace("line", r"(?:\r\n?|\n)\z", "") if multiline else col("line")
    )
    splits = FileSplits.count(
        scanned_df.withColumns(
            {"opens": lit(multiline) & _opens_quote(), "line": stripped_line}
        ),
        count_if("opens").alias("opening"),
        count_if(~is_blank()).alias("filled"),
        F.min(when(~is_blank(), struct("tick", "line"))).alias("first"),
    )
    file_name = col("file_path").alias("file_name")
    lines = splits.number(scanned_df).select("line_id", file_name, "line")
    lines = lines.withColumn("is_cut", lit(False))
    if multiline:
        open_quote_count, line_count = splits.stored.agg(
            F.sum("opening"), F.sum("size")
        ).first()
        if open_quote_count:
            records_df = _merge_multiline_records(
                lines, line_count, max_record_lines
            ).withColumn("line", stripped_line)
            return RawCsv(records_df, headers(records_df))

    line_id = (col("first.tick") + col("shift")).alias("line_id")
    first_lines_df = splits.placed.select(line_id, file_name, "first.line", "filled")
    return RawCsv(
        lines.withColumn("line", stripped_line),
        headers(first_lines_df, stands_for=col("filled")),
    )


def _merge_multiline_records(
    lines: DataFrame, line_count: int, max_record_lines: int
) -> DataFrame:
    """Merge lines into records, shuffling text only for chunks that overlap a multiline record."""
    transition = _make_transition(
        when(_opens_quote(), col("line_id")).otherwise(CLOSED),
        when(col("line").rlike(_STAYS_IN_QUOTES_PATTERN), STILL_OPEN).otherwise(CLOSED),
    )
    transitions_df = lines.withColumns(
        {"place": col("line_id"), "step": transition}
    ).withColumn("run", _chunk_id())
    has_open_quote = F.max(col("step.from_closed") != CLOSED).alias("opens")
    chunks_df = transitions_df.groupBy(*_CHUNK_KEYS).agg(
        _compose_transitions(_collect_sorted_transitions()).alias("step"),
        has_open_quote,
    )
    chunks_df = materialize(chunks_df.withColumnRenamed("run", "place"))
    entry_states_df = _with_entry_states(chunks_df, line_count / RUN_LENGTH)
    multiline_chunks_df = entry_states_df.where(col("opens") | (col("state") != CLOSED))
    multiline_chunks_df = materialize(
        multiline_chunks_df.select("file_name", col("place").alias("run"), "state")
    )

    flagged_df = transitions_df.join(
        broadcast_if_small(multiline_chunks_df), _CHUNK_KEYS, "left"
    )
    multiline_groups = flagged_df.where(col("state").isNotNull()).groupBy(
        *_CHUNK_KEYS, "state"
    )
    first_line_id = coalesce(nullif("state", lit(CLOSED)), "place")
    exceeds_limit = col("place") - first_line_id >= max_record_lines
    fragment_start = col("place") - (col("place") - first_line_id) % max_record_lines
    ends_in_quotes = (
        max_by(_apply_transition(col("state"), col("step")), "place") != CLOSED
    )
    merged_df = (
        _explode_chunks(
            multiline_groups.agg(_collect_sorted_transitions("line").alias("steps"))
        )
        .groupBy(fragment_start.alias("line_id"), "file_name")
        .agg(
            array_join(_collect_sorted_transitions("line")["line"], "").alias("line"),
            (
                F.max(exceeds_limit) | ends_in_quotes & (count("*") == max_record_lines)
            ).alias("is_cut"),
        )
    )
    return materialize(
        flagged_df.where(col("state").isNull()).select(*lines.columns).union(merged_df)
    )


def _with_entry_states(transitions_df: DataFrame, position_bound: float) -> DataFrame:
    """Add each transition's entry ``state``, per file. Requires ``place < position_bound``."""
    extra_cols = [
        name
        for name in transitions_df.columns
        if name not in ("file_name", "place", "step")
    ]
    chunks_df = transitions_df.groupBy("file_name", _chunk_id().alias("run")).agg(
        _collect_sorted_transitions(*extra_cols).alias("steps")
    )
    if position_bound <= RUN_LENGTH:
        return _explode_chunks(chunks_df.withColumn("state", lit(CLOSED)))
    chunks_df = materialize(chunks_df.withColumnRenamed("run", "place"))
    composed_df = chunks_df.select(
        "file_name", "place", _compose_transitions(col("steps")).alias("step")
    )
    entry_states_df = _with_entry_states(composed_df, position_bound / RUN_LENGTH).drop(
        "step"
    )
    return _explode_chunks(chunks_df.join(entry_states_df, ["file_name", "place"]))


def _explode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks (``steps``, entry ``state``) to a row per transition with its entry state."""
    states = aggregate(
        "steps",
        array("state").cast("array<long>"),
        lambda acc, item: array_append(
            acc, _apply_transition(element_at(acc, -1), item.step)
        ),
    )
    exploded_df = chunks_df.select(
        "file_name", inline(arrays_zip("steps", states.alias("state")))
    )
    return exploded_df.where(col("steps").isNotNull()).select(
        "file_name", "steps.*", "state"
    )


def _compose_transitions(items: Column) -> Column:
    """Compose an ordered array of transitions into a single equivalent transition."""

    def compose(acc: Column, item: Column) -> Column:
        return _make_transition(
            _apply_transition(acc.from_closed, item.step),
            _apply_transition(acc.from_open, item.step),
        )

    return aggregate(items, _make_transition(lit(CLOSED), lit(STILL_OPEN)), compose)


def _apply_transition(state: Column, step: Column) -> Column:
    from_open = when(step.from_open == STILL_OPEN, state).otherwise(step.from_open)
    return when(state == CLOSED, step.from_closed).otherwise(from_open)


def _make_transition(from_closed: Column, from_open: Column) -> Column:
    return struct(from_closed, from_open).cast(
        "struct<from_closed long, from_open long>"
    )


def _opens_quote() -> Column:
    return col("line").rlike(_OPENS_QUOTE_PATTERN)


def _collect_sorted_transitions(*extra_cols: str) -> Column:
    return sort_array(collect_list(struct("place", "step", *extra_cols)))


def _chunk_id() -> Column:
    return expr(f"place div {RUN_LENGTH}")
