"""Group near-duplicate documents using fast similarity sketches, LSH and exact verification.

Documents with the same shingle set are first collapsed into one node, so exact duplicates need no
comparisons. Nodes whose sketches match in any band are candidates. The texts are scanned twice:
once to compute all sketches, and once to build full shingle sets for the candidates only.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from offercast.llm.frames import (
    Store,
    join_null_safe,
    join_lookup,
    make_narrow_materializer,
    replicate_rows,
)
from offercast.llm.sketches import ShingleSets
from offercast.llm.text import to_list_array, make_text_udf
from offercast.llm.verification import find_verified_components
from offercast.operators.scratch import materialize
from offercast.operators.small_tables import broadcast_if_small


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Texts match if the Jaccard similarity of their shingle sets is at least ``percent``. The sketch
    has ``bands`` bands of ``rows`` bins each. With the defaults, the probability that a pair shares
    no band is about 5 in a million at the threshold, and 5 in 100 million at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.percent, self.bands, self.rows) < 1
            or self.percent > 100
        ):
            raise ValueError("all settings must be positive, and percent at most 100")


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document
    with that id. Null texts and texts without words have no shingles and match nothing. Rows are
    grouped by text only: duplicate rows get the same result, and sharing an id does not link
    different texts. Null ids sort last. Very long texts are compared in full, with fewer other
    texts in their verification tile. An empty input returns no rows, and other columns are
    ignored.
    """
    grouped = _assign_groups(documents, config)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return grouped.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the row with the smallest id in each group, leaving its columns unchanged."""
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    is_canonical &= col("fingerprint") == col("component_fingerprint")
    canonical_keys = (
        _assign_groups(documents, config)
        .where(is_canonical)
        .select("doc_id", "fingerprint")
    )
    return replicate_rows(
        documents, _fingerprint(), canonical_keys.distinct().withColumn("times", lit(1))
    )


def _assign_groups(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's id and text fingerprint, along with those of its group's canonical row."""
    texts = documents.select("doc_id", _fingerprint().alias("fingerprint"), "text")
    sketches = texts.withColumn("sketch", _minhash_sketch("text", config))
    sketches = materialize(sketches.select("doc_id", "fingerprint", "sketch.*"))

    store = make_narrow_materializer(documents.sparkSession, sketches.count())
    sort_key = struct(isnull("doc_id").alias("is_null"), "doc_id", "fingerprint")
    nodes = store(
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles", "bands")
        .agg(F.min(sort_key).alias("first"), count("*").alias("rows"))
        .withColumn("node", monotonically_increasing_id())
    )
    cell_members = store(_cells(nodes, store))
    candidates = store(
        nodes.join(cell_members, "node", "left_semi").select("node", "first.*")
    )
    shingle_sets = materialize(_build_shingle_sets(texts, candidates, config))
    roots = find_verified_components(cell_members, shingle_sets, config.percent, store)

    # Only rows with an exact or near duplicate need grouping; all others are already canonical.
    roots = roots.union(roots.select("root", "root").distinct())
    grouped = nodes.join(roots, "node", "left").where("rows > 1 OR root IS NOT NULL")
    grouped = store(
        grouped.select("digest", "first", coalesce("root", "node").alias("root"))
    )
    canonical_keys = store(grouped.groupBy("root").agg(F.min("first").alias("first")))
    groups = materialize(
        join_lookup(grouped.drop("first"), canonical_keys, "root").drop("root")
    )
    return join_lookup(sketches.drop("bands"), groups, "digest", "left").select(
        "doc_id",
        "fingerprint",
        "n_shingles",
        coalesce("first", sort_key)["doc_id"].alias("component_id"),
        coalesce("first", sort_key)["fingerprint"].alias("component_fingerprint"),
    )


def _cells(nodes: DataFrame, store: Store) -> DataFrame:
    """Assign the nodes of each multi-node LSH bucket to a ``cell`` keyed by its smallest node id.

    Similar nodes share many buckets, most with the same smallest node. These merge into one cell.
    """
    node_buckets = nodes.select("node", "n_shingles", explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("cell"), count("*").alias("nodes")
    )
    buckets = store(buckets.where(col("nodes") > 1).drop("nodes"))
    return (
        join_lookup(node_buckets, buckets, "bucket")
        .select("cell", "node", "n_shingles")
        .distinct()
    )


def _build_shingle_sets(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, config.shingle_words)
        return to_list_array(shingle_sets.hashes.view(np.int64), shingle_sets.sizes)

    node_texts = join_null_safe(
        texts, broadcast_if_small(nodes), ["doc_id", "fingerprint"]
    )
    shingles = make_text_udf(compute_shingles, "array<long>")("text")
    return (
        node_texts.select("node", "text")
        .distinct()
        .select("node", shingles.alias("shingles"))
    )


def _minhash_sketch(text_col: str, config: SimilarityConfig) -> Column:
    def compute_sketches(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(batch, config.shingle_words)
        band_keys = shingle_sets.band_keys(config.bands, config.rows)
        bands = to_list_array(band_keys.ravel(), np.full(len(batch), config.bands))
        columns = [pa.array(shingle_sets.sizes), shingle_sets.digests(), bands]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands"])

    return make_text_udf(
        compute_sketches, "struct<n_shingles long, digest binary, bands array<long>>"
    )(text_col)


def _fingerprint() -> Column:
    return xxhash64("text")
