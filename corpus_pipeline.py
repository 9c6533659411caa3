"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous stage, and its result is written to Parquet
before the next one starts. All stages except the last preserve their input columns, including any
extra ones. Empty input produces empty output at every stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from offercast import build_session
from offercast.llm import bpe, mixing
from offercast.llm.near_duplicates import drop_near_duplicates
from offercast.llm.quality import QualityRules
from offercast.llm.queries import plan_word_mix, table
from offercast.llm.toxicity import ToxicityModel
from offercast.operators.scratch import scratch_dir, temporary_scratch
from offercast.sources.sinks import write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    Long texts are evaluated without truncation, and duplicates get the same result.
    """
    return QualityRules.fit(*_load_labelled_data(spark, sf_dir)).keep_good(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents. Null and empty texts are kept.

    Long texts are evaluated without truncation, and duplicates get the same result.
    """
    return ToxicityModel.fit(*_load_labelled_data(spark, sf_dir)).keep_clean(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and one copy of each duplicate row.

    Null texts and texts with no words are kept. Long texts are compared on all their shingles.
    """
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each document zero, one or two times.

    A null source is treated as a separate source. Null texts and texts with no words are dropped,
    and duplicate rows are counted individually. Long texts are never truncated.
    """
    return mixing.apply_mix(docs, plan_word_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and a ``decodes_to_text`` round-trip flag.

    All rows are kept, including duplicates. Null or empty texts have no tokens, and long texts are
    not truncated. Existing columns with these three names are overwritten; others are preserved.
    """
    return bpe.encode_and_verify(docs, bpe.Vocabulary.load()).drop("text")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_to_targets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only stage outputs are retained on disk."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = scratch_dir(spark, name)
        with temporary_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), stage_dir)
    return docs


def _load_labelled_data(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the original documents and labels, so training is independent of a stage's input."""
    return table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="where to write the tokenized mix")
    args = parser.parse_args()
    write_table(run(build_session(), args.data), args.result)
