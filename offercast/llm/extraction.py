"""Extract the main text of web pages with a recurrent block labeller.

The labeller is trained once, on a bounded sample. Extraction then runs in the scan stage and
requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, pmod, xxhash64

from offercast.llm import page_examples
from offercast.llm.block_labeller import BlockLabeller
from offercast.llm.fitting import collect_sample, fit_in_tasks
from offercast.llm.html_blocks import join_block_text, parse_leaf_blocks
from offercast.llm.text import make_text_udf

# Pads the word list for synthetic pages when the sample has too few words.
FILLER_WORDS = "Lorem ipsum dolor sit amet, consectetur adipiscing elit.".split() * 100


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts article text, dropping menus, headers, footers, adverts, forms, comments, etc.

    Null or empty HTML and pages without main text produce an empty string. Pages are parsed in
    full, regardless of length or nesting depth. Rows are processed independently, so ``page_id``
    may be null, duplicate rows get the same text, and an empty input returns no rows.
    """

    labeller: BlockLabeller

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 500,
        max_bytes: int = 16 * 2**20,
        layouts: int = 1_500,
    ) -> MainTextExtractor:
        """Train on a sample limited by ``max_pages`` and ``max_bytes``. No labels are needed.

        Sampled pages whose markup identifies the article are used directly as training examples.
        Words from the whole sample are also used to generate ``layouts`` synthetic pages.
        """
        hash_bucket = pmod(xxhash64("page_id"), lit(max(pages.count(), 1)))
        candidates = pages.select("page_id", "html").where(hash_bucket < 2 * max_pages)
        sample = collect_sample(candidates, "page_id", "html", max_pages, max_bytes)[
            "html"
        ].to_pylist()
        sample_bytes = sum(map(len, sample))

        def train(seed: int) -> tuple:
            labelled_pages = [page_examples.label_from_markup(html) for html in sample]
            words = " ".join(
                block.text for page in labelled_pages for block in page.blocks
            ).split()
            words += FILLER_WORDS[len(words) :]
            examples = [page for page in labelled_pages if 1 in page.labels]
            # Oversample real pages when there are few, so that synthetic pages do not dominate.
            examples *= min(
                max_pages // max(len(sample), 1), max_bytes // max(sample_bytes, 1), 10
            )
            examples += [
                page_examples.generate_synthetic_page(words, index)
                for index in range(layouts)
            ]
            return tuple(BlockLabeller.fit(examples, seed))

        [fitted] = fit_in_tasks(pages.sparkSession, train, 1)
        return cls(BlockLabeller(*fitted))

    def main_text(self, html: Column | str) -> Column:
        """Return the main text blocks in page order, one per line, with whitespace collapsed."""
        return make_text_udf(self._main_texts, "string")(html)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace the columns ``text`` and ``n_chars`` (its length in code points)."""
        extracted = pages.withColumn("text", self.main_text("html"))
        return extracted.withColumn("n_chars", length("text").cast("long"))

    def _main_texts(self, html_batch: pa.Array) -> pa.Array:
        pages = [parse_leaf_blocks(html) for html in html_batch.to_pylist()]
        predictions = iter(self.labeller.is_main(pages).tolist())
        return pa.array(
            [join_block_text(blocks, predictions) for blocks in pages], pa.string()
        )
