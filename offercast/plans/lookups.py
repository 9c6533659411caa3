"""Offer and customer lookup tables for scoring, laid out so that cost scales with request volume.

Each person is denormalized into one *account* row: profile, spend and the offers they have
responded to. A single join therefore gives a request all its customer features. Accounts are
partitioned by a hash of the person, and sorted by person within each bucket. A small batch of
requests reads only the matching buckets, skips pages that cannot contain its persons, and shuffles
only the requested accounts. Millions of requests scan every bucket, but still shuffle little more
than the requested accounts.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from offercast.campaign import Campaign
from offercast.functions.columns import flag
from offercast.operators.concurrency import run_concurrently
from offercast.operators.key_filter import Transform, build_bloom_filter
from offercast.operators.scratch import materialize
from offercast.operators.sliced import SlicedFrame
from offercast.operators.small_tables import (
    LARGE_BROADCAST_BYTES,
    MAX_LISTED_KEYS,
    broadcast_if_small,
)
from offercast.plans import labels, prepare
from offercast.plans.spend import customer_spend
from offercast.sources import filesystem
from offercast.sources.sinks import write_tables

ACCOUNTS_PER_BUCKET = 250_000
MAX_BUCKETS = 16_384
# Maximum length of an account's ``answered`` array. Accounts with more store them as rows instead.
MAX_LISTED_ANSWERS = 1_000

_PROFILE_COLUMNS = ("gender", "age", "income", "days_registered")
_SPEND_COLUMNS = ("trans_cnt", "amount_cnt", "avg_spent")
# Broadcast overhead per key, excluding the key string itself.
_KEY_BYTES = 32


@dataclass(frozen=True)
class Lookups:
    """Lookup tables that supply the features for scoring requests.

    Attributes:
        accounts: One row per person, with profile, spend and an array of the offers ``answered``.
        unlisted_answers: The (``person``, ``offer_id``) pairs with a response that are not in an
            ``answered`` array, or None if there are none. The arrays are populated only on save,
            because for a single use building them costs more than the join they avoid.
        buckets: Number of ``bucket`` values by which saved accounts are partitioned.
    """

    offers: DataFrame
    accounts: DataFrame
    unlisted_answers: DataFrame | None = None
    buckets: int | None = None

    @classmethod
    def of(cls, campaign: Campaign) -> Lookups:
        return cls.combine(
            prepare.prepare_offers(campaign.portfolio),
            prepare.prepare_customers(campaign.profiles, campaign.settings.as_of),
            customer_spend(campaign.transcript, campaign.settings.spend_before),
            labels.responders(labels.label_receipts(campaign.transcript)),
        )

    @classmethod
    def combine(
        cls,
        offers: DataFrame,
        customers: DataFrame,
        spend: DataFrame,
        responders: DataFrame,
    ) -> Lookups:
        accounts = _merge_accounts(
            customers, spend, answered=array().cast("array<string>")
        )
        return cls(offers, accounts, responders.select("person", "offer_id"))

    @property
    def spend(self) -> DataFrame:
        """Accounts with at least one purchase, in the ``customer_spend`` schema."""
        return self.accounts.where(col("trans_cnt") > 0).select(
            "person", *_SPEND_COLUMNS
        )

    @property
    def responders(self) -> DataFrame:
        """All (``person``, ``offer_id``) pairs with a response."""
        if self.buckets is None:
            return self.unlisted_answers
        listed = self.accounts.select("person", explode("answered").alias("offer_id"))
        return (
            listed
            if self.unlisted_answers is None
            else listed.union(self.unlisted_answers)
        )

    def enrich(self, requests: DataFrame) -> DataFrame:
        """Left join account and offer features to each request, and add ``prev_resp``.

        ``requests`` is read more than once, so it should be materialized.
        """
        pruned, sliced, offers = run_concurrently(
            requests.sparkSession,
            partial(self.narrowed_to, requests),
            partial(SlicedFrame.of, requests, ["person"], ["row_id"]),
            partial(broadcast_if_small, self.offers),
        )
        by_person = sliced.lookup(pruned.accounts)
        if (unlisted := pruned._marked_unlisted()) is not None:
            by_person = by_person.lookup(unlisted, also_on=["offer_id"])
        pairs = by_person.rows.join(offers, "offer_id", "left")
        return pairs.withColumn("prev_resp", self._has_answered())

    def with_prev_resp(self, pairs: DataFrame) -> DataFrame:
        """Add ``prev_resp`` to distinct (account, ``offer_id``) pairs."""
        if (unlisted := self._marked_unlisted()) is not None:
            pairs = pairs.join(
                broadcast_if_small(unlisted), ["person", "offer_id"], "left"
            )
        return pairs.withColumn("prev_resp", self._has_answered())

    def narrowed_to(self, requests: DataFrame) -> Lookups:
        """Prune saved lookups to roughly the requested persons; return unsaved ones unchanged."""
        if self.buckets is None:
            return self
        persons = requests.select("person").dropna().distinct()
        size = F.sum(octet_length("person") + _KEY_BYTES)
        bucket_ids, count, size = persons.agg(
            collect_set(self._bucket), F.count("*"), size
        ).first()
        person_filter = _build_person_filter(persons, count, size)
        accounts = person_filter(self.accounts.where(col("bucket").isin(bucket_ids)))
        unlisted = (
            None
            if self.unlisted_answers is None
            else person_filter(self.unlisted_answers)
        )
        return replace(self, accounts=accounts, unlisted_answers=unlisted)

    def packed(self) -> Lookups:
        """Convert to the storage layout: collect responses into arrays and bucket the accounts."""
        pairs, unlisted = self.responders, None
        over_limit = (
            pairs.groupBy("person").count().where(col("count") > MAX_LISTED_ANSWERS)
        )
        account_count, all_within_limit = run_concurrently(
            pairs.sparkSession, self.accounts.count, over_limit.isEmpty
        )
        if not all_within_limit:
            over_limit = broadcast_if_small(materialize(over_limit))
            unlisted, pairs = (
                pairs.join(over_limit, "person", how) for how in ("semi", "anti")
            )
        accounts = _merge_accounts(
            self.accounts, pairs, answered=sort_array(collect_list("offer_id"))
        )
        num_buckets = min(
            math.ceil(max(account_count, 1) / ACCOUNTS_PER_BUCKET), MAX_BUCKETS
        )
        bucketed = replace(self, unlisted_answers=unlisted, buckets=num_buckets)
        return replace(
            bucketed, accounts=accounts.withColumn("bucket", bucketed._bucket)
        )

    def save(self, folder: str) -> None:
        """Write the tables to ``folder``, which must not already contain them."""
        spark = self.offers.sparkSession
        packed = self.packed()
        by_bucket = packed.accounts.repartition("bucket").sortWithinPartitions(
            "bucket", "person"
        )
        unpartitioned = {
            "offers": self.offers,
            "unlisted_answers": packed.unlisted_answers,
        }
        run_concurrently(
            spark,
            partial(
                by_bucket.write.partitionBy("bucket").parquet, f"{folder}/accounts"
            ),
            partial(
                write_tables,
                folder,
                **{name: df for name, df in unpartitioned.items() if df is not None},
            ),
        )
        metadata = {"buckets": packed.buckets, "schema": by_bucket.schema.jsonValue()}
        filesystem.write_text(spark, f"{folder}/accounts.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Lookups:
        """Load lookups written by ``save``, or the legacy four-table layout of older models."""

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}")

        entries = filesystem.children(spark, folder)
        if "accounts" not in entries:
            return cls.combine(
                *map(read_table, ("offers", "customers", "spend", "responders"))
            )
        metadata = json.loads(filesystem.read_text(spark, f"{folder}/accounts.json"))
        schema = StructType.fromJson(metadata["schema"])
        accounts = spark.read.schema(schema).parquet(f"{folder}/accounts")
        unlisted = (
            read_table("unlisted_answers") if "unlisted_answers" in entries else None
        )
        return cls(read_table("offers"), accounts, unlisted, metadata["buckets"])

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64("person"), lit(self.buckets)).cast("int")

    def _marked_unlisted(self) -> DataFrame | None:
        if self.unlisted_answers is None:
            return None
        return self.unlisted_answers.withColumn("is_unlisted_answer", lit(True))

    def _has_answered(self) -> Column:
        is_listed = array_contains("answered", col("offer_id"))
        if self.unlisted_answers is None:
            return flag(is_listed)
        return flag(is_listed | col("is_unlisted_answer"))


def _build_person_filter(persons: DataFrame, count: int, size: int | None) -> Transform:
    """Build a scan-stage filter for ``count`` persons whose IDs total ``size`` bytes.

    Small sets use a pushdown predicate so Parquet can skip pages; larger ones use a broadcast semi
    join. Sets too large for that use a broadcast Bloom filter, which allows false positives.
    """
    if count <= MAX_LISTED_KEYS:
        person_ids = [person for (person,) in persons.collect()]
        return lambda df: df.where(col("person").isin(person_ids))
    if size <= LARGE_BROADCAST_BYTES:
        return lambda df: df.join(broadcast(persons), "person", "semi")
    return build_bloom_filter(persons, count, LARGE_BROADCAST_BYTES)


def _merge_accounts(
    accounts: DataFrame, others: DataFrame, answered: Column
) -> DataFrame:
    """Merge two tables with different columns by person. Unlike a full join, keeps partitioning."""
    agg_exprs = (
        F.max(name).alias(name) for name in (*_PROFILE_COLUMNS, *_SPEND_COLUMNS)
    )
    combined = accounts.unionByName(others, allowMissingColumns=True)
    return combined.groupBy("person").agg(*agg_exprs, answered.alias("answered"))
