"""Stream-stream join of predictions and outcomes that keeps only unmatched rows in state.

Without a watermark, Spark's built-in join retains every row indefinitely, as another match might
arrive. Here each ``row_id`` occurs once per side, so a row can be evicted as soon as it matches.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# IDs that differ only in these low bits share one state entry and one Python call.
ID_BITS_PER_GROUP = 12

_OUTPUT_SCHEMA = "row_id long, predicted int, actual int"
_STATE_SCHEMA = "row_ids array<long>, labels array<int>, are_outcomes array<boolean>"


def match_streams(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Emit ``row_id``, ``predicted`` and ``actual`` once both sides arrive with a 0 or 1 label."""
    tagged_predictions, tagged_outcomes = (
        df.select("row_id", "responded", lit(is_outcome).alias("is_outcome"))
        for df, is_outcome in ((predictions, False), (outcomes, True))
    )
    return (
        tagged_predictions.union(tagged_outcomes)
        .where(col("row_id").isNotNull() & col("responded").isin(0, 1))
        .withColumn("id_group", shiftright("row_id", ID_BITS_PER_GROUP))
        .groupBy("id_group")
        .applyInPandasWithState(
            _match_with_state,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _match_with_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    unmatched = (
        {row[0]: row for row in zip(*state.get, strict=True)} if state.exists else {}
    )
    matches = []
    for pdf in arrivals:
        columns = (pdf[name].tolist() for name in ("row_id", "responded", "is_outcome"))
        for row in zip(*columns, strict=True):
            row_id, label, is_outcome = row
            _, other_label, other_is_outcome = unmatched.setdefault(row_id, row)
            if other_is_outcome != is_outcome:
                del unmatched[row_id]
                labels = (other_label, label) if is_outcome else (label, other_label)
                matches.append((row_id, *labels))
    if unmatched:
        state.update(tuple(map(list, zip(*unmatched.values(), strict=True))))
    elif state.exists:
        state.remove()
    if matches:
        yield pd.DataFrame(matches, columns=["row_id", "predicted", "actual"])
