"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offercast.operators.small_tables import constant_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no\xa0break space\x1cinside\x85",
    "  it's 12,345\r\n\r\nÉté 漢字 😀\x00 <|endoftext|>  ",
]
SYLLABLES = (
    "an be ci do er fa gu ha in jo ka le mi no or pa qui re sa te un vi wo ze".split()
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words."""
    rng, parts = Random(seed), []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))))
        parts.append(rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0])
    return "".join(parts).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable = ()
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``. IDs default to a sequence starting at 0."""
    rows = zip(ids, texts, strict=True) if ids else enumerate(texts)
    return constant_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("extra")))
