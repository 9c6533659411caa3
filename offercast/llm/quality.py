"""Filter low-quality documents with two base rules and a decision list learned from labels.

The learned rules are thresholds on ratios of text statistics, so every rejection is interpretable.
They are evaluated as a single Spark CASE expression during the scan, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, when, xxhash64

from offercast.llm.decision_list import Rule, first_matching_rule, learn_rules
from offercast.llm.fitting import sample_labelled_documents
from offercast.llm.frames import temp_column_name
from offercast.llm.text_statistics import COUNT_FIELDS, text_statistics

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Minimum fraction of labelled documents a learned rule must reject, to avoid fitting noise.
MIN_SUPPORT_FRACTION = 0.001

# Features available to the rules, as name -> (numerator, denominator).
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_marks_per_word": ("n_sentence_marks", "n_words"),
    "capital_word_share": ("n_capital_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
}


@dataclass(frozen=True)
class QualityRules:
    """An ordered list of learned rules. A document that matches any rule is rejected.

    Null or empty text has no words and fails the base rules. Rows are evaluated independently, so
    duplicate rows get the same result, and empty input produces empty output.
    """

    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_documents: int = 20_000
    ) -> QualityRules:
        """Fit rules to ``labels.quality`` (0 is low) on a sample of up to ``max_documents``.

        Training uses only documents that pass the base rules. Unless both classes are present
        among them, no rules are learned and only the base rules apply.
        """
        counts = col("counts")
        features = _build_ratio_features(counts)
        sample = (
            sample_labelled_documents(documents, labels, "quality", max_documents)
            .select("doc_id", "label", text_statistics("text").alias("counts"))
            .orderBy(xxhash64("doc_id"), counts)
            .limit(max_documents)
            .withColumns(
                features | {"base_failed": _base_rejection_reason(counts).isNotNull()}
            )
            .drop(counts)
            .toArrow()
            .to_pandas()
        )
        sample = sample[~sample["base_failed"]]
        min_support = max(2, round(MIN_SUPPORT_FRACTION * len(sample)))
        is_low_quality = sample["label"].to_numpy() == 0
        return cls(
            learn_rules(sample[list(features)], is_low_quality, min_support=min_support)
        )

    def assess(self, documents: DataFrame) -> DataFrame:
        """Add text statistics, ``base_failed``, ``kept`` and ``rejected_by`` (the matching rule).

        Existing columns with these names are overwritten.
        """
        temp_col = temp_column_name()
        counts = col(temp_col)
        result_cols = {
            "base_failed": _base_rejection_reason(counts).isNotNull(),
            "kept": self._rejection(counts).isNull(),
            "rejected_by": self._rejection(counts),
        }
        with_stats = documents.withColumn(temp_col, text_statistics("text"))
        return with_stats.withColumns(
            {field: counts[field] for field in COUNT_FIELDS} | result_cols
        ).drop(temp_col)

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass all rules, with their columns unchanged."""
        return documents.where(self._rejection(text_statistics("text")).isNull())

    def _rejection(self, counts: Column) -> Column:
        return coalesce(
            _base_rejection_reason(counts),
            first_matching_rule(self.rules, _build_ratio_features(counts)),
        )


def _base_rejection_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return when(counts["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "repetitive"
    )


def _build_ratio_features(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
