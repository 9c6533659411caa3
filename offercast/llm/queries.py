"""Queries that run the corpus operators with production parameters on Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    sha2,
    substring_index,
    zeroifnull,
)

from offercast.llm import bpe, mixing, sharding, token_counts, warc
from offercast.llm.divergence import audit_sources
from offercast.llm.extraction import MainTextExtractor
from offercast.llm.near_duplicates import find_duplicate_groups
from offercast.llm.nearest import find_nearest_neighbours
from offercast.llm.product_codes import Codebooks, with_group_errors
from offercast.llm.quality import QualityRules
from offercast.llm.token_store import TokenStore, with_checksums
from offercast.llm.tokenizer_file import TokenizerFile
from offercast.llm.toxicity import ToxicityModel
from offercast.operators.scratch import materialize, scratch_dir

MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=2
)
SHARD_BYTES = 16 * 2**20
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
END_OF_DOCUMENT_ID = 2

# Independent DuckDB reference implementation of ``source_divergences``.
SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counted AS (
    SELECT lang, source, term, coalesce(used.n, 0) AS n, kept.n AS n_in_lang
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) AS used
        USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
        1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER own AS p,
        1 + 1000000000::HUGEINT * (n_in_lang + 5) // sum(n_in_lang + 5) OVER own AS q
    FROM counted WINDOW own AS (PARTITION BY lang, source)
), listed AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
        coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources AS a JOIN sources AS b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares AS x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares AS y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 50
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = table(spark, data_dir, "documents")
    return bpe.encode_and_decode(documents, bpe.Vocabulary.load(), packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated total at each length."""
    return token_counts.length_histogram(
        table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back the record metadata."""
    archive_dir = out_dir or scratch_dir(spark, "archives")
    warc.write_warc(table(spark, data_dir, "pages"), archive_dir)
    return warc.read_warc(spark, archive_dir, with_payloads=False).select(
        "page_id",
        "payload_bytes",
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a quarter of the labels ``held_out`` for evaluation."""
    documents = table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = ToxicityModel.fit(
        documents, table(spark, data_dir, "labels").where(~held_out)
    )
    scored = model.assess(documents.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def plan_word_mix(documents: DataFrame) -> DataFrame:
    """Plan the data mix for ``MIX_CONFIG``, budgeting by word count and prioritising prose."""
    return mixing.plan_mix(
        documents, MIX_CONFIG, mixing.word_count("text"), mixing.prose_ratio("text")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's target."""
    return plan_word_mix(table(spark, data_dir, "documents")).drop("fingerprint")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th vector, excluding itself."""
    embeddings = table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(embeddings, queries, NUM_NEIGHBOURS)


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = table(spark, data_dir, "pages")
    return (
        MainTextExtractor.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and rejecting rule, if any."""
    documents = table(spark, data_dir, "documents")
    rules = QualityRules.fit(documents, table(spark, data_dir, "labels"))
    return rules.assess(documents.select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_duplicate_groups(table(spark, data_dir, "documents"))


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards, then read back each document's shard and size in bytes."""
    documents = table(spark, data_dir, "documents")
    directory = sharding.build_shard_directory(documents, SHARD_BYTES)
    assigned = sharding.assign_shards(documents, directory)
    stored = sharding.write_shards(assigned, out_dir or scratch_dir(spark, "shards"))
    n_bytes = zeroifnull(sharding.text_bytes()).cast("long")
    return stored.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def token_store_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token ids to ORC, then read back each document's location and checksum."""
    documents = table(spark, data_dir, "documents")
    store_dir = out_dir or scratch_dir(spark, "tokens")
    store = TokenStore.write(
        documents, store_dir, TokenizerFile.load(), END_OF_DOCUMENT_ID
    )
    return with_checksums(store.read()).drop("token_ids")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language and each source's overrepresented terms."""
    return audit_sources(table(spark, data_dir, "documents"))


def quantize_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each vector to four bytes and report the error per vector and per label."""
    embeddings = table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codebooks = Codebooks.fit(embeddings)
    encoded = materialize(codebooks.encode(embeddings).drop("embedding"))
    return with_group_errors(encoded, "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )
