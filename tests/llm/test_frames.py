"""Tests for DataFrame helpers: salted joins, running totals, connected components and sampling."""

from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from offercast.llm import workers
from offercast.llm.components import connected_components
from offercast.llm.fitting import collect_sample, sample_labelled_documents
from offercast.llm.frames import join_lookup, with_running_totals
from offercast.operators.small_tables import constant_table
from tests.llm.support import make_corpus
from tests.support import configured, to_sorted_rows


@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_join_salts_hot_key_without_dropping_rows(spark):
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    lookup_df = spark.range(-1, 450).selectExpr("id AS key", "2 * id AS value")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(skewed_df, lookup_df, "key", "left").withColumn(
            "task", spark_partition_id()
        )
        result = joined_df.toArrow()
    assert to_sorted_rows(result.drop_columns("task")) == to_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert result.to_pandas().query("key == -1")["task"].value_counts().max() < 300


def test_default_batch_size_limit_applies_unless_session_overrides_it(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes() -> int:
        texts = spark.range(2_000, numPartitions=1).selectExpr(
            "repeat('x', 10000) AS text"
        )
        return max(
            workers.map_batches(texts, get_batch_sizes, "size long").collect()
        ).size

    spark.conf.unset(workers.BATCH_BYTES_CONF)
    assert get_max_batch_bytes() < 1.1 * workers.DEFAULT_BATCH_BYTES
    with configured(spark, {workers.BATCH_BYTES_CONF: "100m"}):
        assert get_max_batch_bytes() > 20_000_000


def test_running_totals_accumulate_across_blocks(spark):
    df = spark.range(200).selectExpr(
        "id", "nullif(id % 2, 0) AS part", "id DIV 7 AS block"
    )
    result = with_running_totals(
        df.withColumn("n", df.id), ["part"], "block", ["id"], ["n"]
    )
    expected = [
        (n, running_total - n, sum(partition))
        for partition in (range(0, 200, 2), range(1, 200, 2))
        for n, running_total in zip(partition, accumulate(partition), strict=True)
    ]
    assert to_sorted_rows(result.select("id", "n_before", "n_total")) == sorted(
        expected
    )


def test_connected_components_handles_chain_star_self_loop_and_reversed_edges(spark):
    chain = Random(0).sample(range(40), 40)
    star = [(999, leaf) for leaf in range(100, 150)]
    edges = [*zip(chain, chain[1:]), *star, (500, 500), (601, 600), (600, 601)]
    roots = dict(
        connected_components(constant_table(spark, edges, "a long, b long")).collect()
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )
    assert roots == expected | {601: 600}


def test_sampling_skips_invalid_labels_and_respects_size_limits(spark):
    documents = make_corpus(spark, ["x" * 10] * 50 + ["x" * 1_000])
    rows = [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        *((n, 1) for n in [3, *range(3, 51)]),
    ]
    labels = constant_table(spark, rows, "doc_id long, y int")
    labelled = sample_labelled_documents(documents, labels, "y", max_documents=99)
    assert to_sorted_rows(labelled.select("doc_id")) == [(n,) for n in range(3, 51)]
    assert (
        collect_sample(labelled, "doc_id", "text", max_rows=7, max_bytes=10**6).num_rows
        == 7
    )
    assert (
        collect_sample(labelled, "doc_id", "text", max_rows=99, max_bytes=205).num_rows
        == 20
    )
