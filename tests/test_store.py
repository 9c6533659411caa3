"""Tests that stored tables are consistent across split, reordered, replayed and failed batches."""

import re
from dataclasses import replace
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from offercast import ResponseModel, Store
from offercast.jobs import refresh
from offercast.models import response
from offercast.operators import small_tables
from offercast.operators.scratch import get_checkpoint_root
from offercast.operators.small_tables import constant_table
from offercast.plans import events, spend
from offercast.plans.labels import label_incrementally
from offercast.queries import all_queries
from offercast.queries.folder import load_campaign, table, tables
from offercast.sources import filesystem, schemas
from offercast.sources.versions import ConflictError, get_latest_path
from offercast.streaming import jobs
from offercast.streaming.files import backfill, read_file_stream
from tests.support import (
    STATIC_PLAN_CONF,
    assert_same_rows,
    configured,
    physical_plan,
    to_sorted_rows,
    run_statement_as_arrow,
    stored_plans,
)


class Stopped(Exception):
    pass


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, f"{tmp_path}/store")


@pytest.fixture
def before_commit(monkeypatch):
    """Replace one commit to a table with a hook, after letting `skip_commits` commits through."""
    original_publish = filesystem.publish

    def install_hook(table_path: str, hook, skip_commits: int = 0) -> None:
        commit_counter = count()

        def patched_publish(spark, staging_path, path):
            if (
                path.startswith(f"{table_path}/")
                and next(commit_counter) == skip_commits
            ):
                return hook(partial(original_publish, spark, staging_path, path))
            return original_publish(spark, staging_path, path)

        monkeypatch.setattr(filesystem, "publish", patched_publish)

    return install_hook


@pytest.fixture
def stop_once(before_commit):
    """Make one write to a table fail immediately before or after it commits."""

    def inject_failure(
        table_path: str, after_commit: bool, skip_commits: int = 0
    ) -> None:
        def fail(commit):
            if after_commit:
                commit()
            raise Stopped

        before_commit(table_path, fail, skip_commits)

    return inject_failure


def split_by_key_hash(df, key: str, num_splits: int):
    return [
        df.where(pmod(xxhash64(key), lit(num_splits)) == i) for i in range(num_splits)
    ]


def test_upsert_keeps_latest_rows_across_compaction(spark, store):
    matrix = replace(store.confusion, max_deltas=2)
    assert matrix.read().count() == 0
    for cases in range(1, 6):
        matrix.upsert(
            constant_table(spark, [(0, 0, cases), (1, cases % 3, cases)], matrix.schema)
        )
    assert to_sorted_rows(matrix.read()) == [(0, 0, 5), (1, 0, 3), (1, 1, 4), (1, 2, 5)]
    assert to_sorted_rows(matrix.read(upto=3)) == [
        (0, 0, 3),
        (1, 0, 3),
        (1, 1, 1),
        (1, 2, 2),
    ]
    assert len({path.split("/")[-2] for path in matrix.read().inputFiles()}) == 2


def test_event_merge_handles_split_failed_and_replayed_batches(
    spark, messy_dir, store, stop_once
):
    transcript, lines = tables(spark, messy_dir, "transcript", "transcript_lines")
    first, second, third = split_by_key_hash(lines, "seq", 3)
    refresh.seed_events(store, transcript)
    refresh.refresh_all(store)

    refresh.merge_events(store, third)
    stop_once(store.spend.path, after_commit=False)
    with pytest.raises(Stopped):
        refresh.refresh_all(store)
    stop_once(store.events.path, after_commit=False)
    with pytest.raises(Stopped):
        refresh.merge_events(store, first)
    for batch in (first, second, third):
        refresh.merge_events(store, batch)
    refresh.refresh_all(store)
    refresh.refresh_all(store)

    for actual, name, extra_col in [
        (events.decode(store.events.read()), "merge_transcript_delivery", "origin"),
        (
            spend.with_avg_spent(store.spend.read()),
            "refresh_customer_spend",
            "new_transactions",
        ),
        (store.labels.read(), "refresh_receipt_labels", "action"),
    ]:
        assert_same_rows(
            actual, run_statement_as_arrow(name, messy_dir).drop_columns(extra_col)
        )
    statuses = run_statement_as_arrow("ingest_transcript_jsonl", messy_dir)[
        "status"
    ].to_pylist()
    assert store.rejected_events.read().count() == statuses.count("malformed") > 0


def test_replayed_profile_batch_does_not_overwrite_newer_records(
    spark, messy_dir, store
):
    profiles, lines = tables(spark, messy_dir, "member_profiles", "profile_lines")
    older = lines.where("line_id < 30")
    newer = lines.where("line_id >= 30")
    refresh.seed_profiles(store, profiles)
    for batch in (older, newer, older):
        refresh.merge_profiles(store, batch)

    expected = run_statement_as_arrow("upsert_profiles", messy_dir).drop_columns(
        "action"
    )
    assert_same_rows(store.profiles.read().drop("line_id"), expected)
    statuses = run_statement_as_arrow("ingest_profiles_jsonl", messy_dir)[
        "status"
    ].to_pylist()
    assert store.rejected_profiles.read().count() == len(statuses) - statuses.count(
        "ok"
    )


def test_seeding_after_merge_preserves_seed_and_merged_rows(spark, messy_dir, store):
    refresh.merge_events(store, table(spark, messy_dir, "transcript_lines"))
    refresh.merge_profiles(store, table(spark, messy_dir, "profile_lines"))
    for _ in range(2):
        refresh.seed_events(store, table(spark, messy_dir, "transcript"))
        refresh.seed_profiles(store, table(spark, messy_dir, "member_profiles"))
    merged = run_statement_as_arrow("merge_transcript_delivery", messy_dir)
    assert_same_rows(store.events.read().select("seq"), merged.select(["seq"]))
    expected = run_statement_as_arrow("upsert_profiles", messy_dir).drop_columns(
        "action"
    )
    assert_same_rows(store.profiles.read().drop("line_id"), expected)


def test_concurrent_appends_do_not_lose_events(spark, messy_dir, store, before_commit):
    transcript = table(spark, messy_dir, "transcript")
    first, shared, second = split_by_key_hash(transcript, "seq", 3)

    def commit_after_concurrent_append(commit):
        store.events.append_new(second.union(shared))
        commit()

    before_commit(store.events.path, commit_after_concurrent_append)
    store.events.append_new(first.union(shared))
    assert_same_rows(events.decode(store.events.read()), events.decode(transcript))


def test_conflicting_upsert_fails_without_modifying_table(spark, store, before_commit):
    def upsert(cases: int) -> None:
        store.confusion.upsert(
            constant_table(spark, [(0, 0, cases)], store.confusion.schema)
        )

    before_commit(store.confusion.path, lambda commit: (upsert(1), commit()))
    with pytest.raises(ConflictError):
        upsert(2)
    assert to_sorted_rows(store.confusion.read()) == [(0, 0, 1)]


def test_log_compaction_preserves_rows_and_history(spark, messy_dir, store):
    transcript = table(spark, messy_dir, "transcript")
    *batches, last_batch = split_by_key_hash(transcript, "seq", 4)
    for batch in batches:
        store.events.append_new(batch)
    store.compact()
    store.events.append_new(last_batch)
    assert len({path.split("/")[-2] for path in store.events.read().inputFiles()}) == 2
    assert_same_rows(events.decode(store.events.read()), events.decode(transcript))
    assert_same_rows(
        store.events.read(after=1, upto=2).select("seq"), batches[1].select("seq")
    )


@pytest.mark.parametrize("listed_keys", [0, 500])
def test_refresh_relabels_only_receipts_near_new_events(
    spark, store, monkeypatch, listed_keys
):
    monkeypatch.setattr(small_tables, "LARGE_BROADCAST_BYTES", 0)
    monkeypatch.setattr(small_tables, "MAX_LISTED_KEYS", listed_keys)

    def ingest(*rows: tuple) -> None:
        rows_with_offer = [(*row, {"offer id": "a"}) for row in rows]
        store.events.append_new(
            spark.createDataFrame(rows_with_offer, schemas.TRANSCRIPT)
        )
        refresh.refresh_labels(store)

    ingest(*((seq, "pqr"[seq % 3], events.RECEIVED, seq) for seq in range(60)))
    scanned_dfs, decode = [], events.offer_events
    monkeypatch.setattr(
        events, "offer_events", lambda df: scanned_dfs.append(df) or decode(df)
    )
    ingest(
        (100, "p", events.VIEWED, 30),
        (101, "p", events.COMPLETED, 31),
        (102, "r", "other", 99),
    )

    written = spark.read.parquet(get_latest_path(spark, store.labels.path)).select(
        "seq", "responded"
    )
    assert to_sorted_rows(written) == [(27, 0), (30, 1), (56, 0), (59, 0)]
    assert [df.count() for df in scanned_dfs] == [3]


def test_batch_above_broadcast_threshold_shuffles_history_once(
    spark, messy_dir, monkeypatch
):
    decoded = events.offer_events(table(spark, messy_dir, "transcript"))
    history, new_events = split_by_key_hash(decoded, "seq", 2)
    expected = label_incrementally(new_events, history).toArrow()
    monkeypatch.setattr(small_tables, "LARGE_BROADCAST_BYTES", 2_000)
    with configured(spark, STATIC_PLAN_CONF), stored_plans() as plans:
        labels = label_incrementally(new_events, history)
        plans.append(physical_plan(labels))
    assert "".join(plans).count("hashpartitioning(person#") == 1
    assert_same_rows(labels, expected)


def test_event_deduplication_shuffles_only_seq_column(spark, messy_dir, store):
    transcript = table(spark, messy_dir, "transcript")
    first, shared, second = split_by_key_hash(transcript, "seq", 3)
    store.events.append_new(first.union(shared))
    with configured(spark, STATIC_PLAN_CONF), stored_plans() as plans:
        store.events.append_new(second.union(shared))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", "".join(plans))
    assert {re.sub(r"#\w+", "", columns) for columns in shuffle_inputs} == {"seq"}
    assert_same_rows(events.decode(store.events.read()), events.decode(transcript))


def test_prefilter_handles_key_set_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(small_tables, "LARGE_BROADCAST_BYTES", 0)
    keys = spark.range(0, 3_000, 3)
    assert to_sorted_rows(
        small_tables.prefilter(keys)(spark.range(5_000))
    ) == to_sorted_rows(keys)


@pytest.fixture(
    params=[False, True], ids=["stopped before a write", "stopped after a write"]
)
def run_with_a_stop(request, spark, tmp_path, stop_once):
    """Stream tables in three out-of-order batches, failing in the second and then resuming."""

    def run(job, target, split_key, *input_dfs):
        paths = [f"{tmp_path}/landing-{index}" for index in range(len(input_dfs))]

        def write_batch(batch_id: int) -> None:
            for index, (df, path) in enumerate(zip(input_dfs, paths, strict=True)):
                batch = split_by_key_hash(df, split_key, 3)[(batch_id + index) % 3]
                batch.coalesce(1).write.mode("append").parquet(path)

        def run_stream() -> None:
            streams = (
                read_file_stream(spark, p, df.schema, 1)
                for p, df in zip(paths, input_dfs)
            )
            job(*streams).trigger(availableNow=True).start().awaitTermination()

        write_batch(0)
        run_stream()
        write_batch(1)
        stop_once(target.path, after_commit=request.param)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
        write_batch(2)
        run_stream()
        return target.read()

    return run


def test_streaming_ingest(spark, messy_dir, store, run_with_a_stop):
    lines = table(spark, messy_dir, "transcript_lines")
    lines_with_id = lines.withColumn("arrival", monotonically_increasing_id())

    def job(stream):
        return jobs.ingest_events(stream.drop("arrival"), store)

    event_log = run_with_a_stop(job, store.events, "arrival", lines_with_id)
    assert_same_rows(
        events.decode(event_log),
        run_statement_as_arrow("stream_ingest_transcript", messy_dir),
    )
    statuses = run_statement_as_arrow("ingest_transcript_jsonl", messy_dir)[
        "status"
    ].to_pylist()
    assert store.rejected_events.read().count() == statuses.count("malformed")


def test_streaming_labels(spark, messy_dir, store, run_with_a_stop):
    transcript = table(spark, messy_dir, "transcript")
    labels = run_with_a_stop(
        lambda s: jobs.label_receipts(s, store), store.labels, "seq", transcript
    )
    assert_same_rows(labels, run_statement_as_arrow("label_receipts", messy_dir))


def test_streaming_spend(spark, messy_dir, store, run_with_a_stop):
    transcript = table(spark, messy_dir, "transcript")
    target = store.streamed_spend
    totals = run_with_a_stop(
        lambda s: jobs.customer_spend(s, store), target, "seq", transcript
    )
    assert_same_rows(
        spend.with_avg_spent(totals),
        run_statement_as_arrow("customer_spend", messy_dir),
    )


def test_streaming_funnel(spark, messy_dir, store, run_with_a_stop):
    transcript, offers = tables(spark, messy_dir, "transcript", "portfolio")
    funnel = run_with_a_stop(
        lambda s: jobs.daily_funnel(s, offers, store), store.funnel, "seq", transcript
    )
    assert_same_rows(funnel, run_statement_as_arrow("stream_daily_funnel", messy_dir))


def test_streaming_scores(spark, messy_dir, store, run_with_a_stop):
    model = response.train(load_campaign(spark, messy_dir), response.DEFAULT_GRID).model
    requests = table(spark, messy_dir, "score_requests")
    scored = run_with_a_stop(
        lambda s: jobs.score_requests(s, model, store),
        store.predictions,
        "row_id",
        requests,
    )
    assert_same_rows(scored, model.score(requests))


def test_streaming_confusion_matrix(spark, messy_dir, store, run_with_a_stop):
    dfs = tables(spark, messy_dir, "past_predictions", "past_outcomes")
    matrix = run_with_a_stop(
        lambda *streams: jobs.prediction_quality(*streams, store),
        store.confusion,
        "row_id",
        *dfs,
    )
    assert_same_rows(
        matrix, run_statement_as_arrow("stream_prediction_quality", messy_dir)
    )


def test_stream_evicts_matched_state_and_cleans_up_temp_checkpoints(
    spark, tmp_path, store
):
    def ingest_and_count_state(source_index: int, ids: range) -> int:
        df = constant_table(spark, [(n << 20, 1) for n in ids], schemas.OUTCOMES)
        df.write.mode("append").parquet(f"{tmp_path}/{source_index}")
        streams = (
            read_file_stream(spark, f"{tmp_path}/{n}", schemas.OUTCOMES)
            for n in range(2)
        )
        query = (
            jobs.prediction_quality(*streams, store).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    (tmp_path / "1").mkdir()
    initial_checkpoints = set(filesystem.children(spark, get_checkpoint_root(spark)))
    assert [
        ingest_and_count_state(0, range(10)),
        ingest_and_count_state(1, range(3, 12)),
    ] == [10, 5]
    assert to_sorted_rows(store.confusion.read().where("cases > 0")) == [(1, 1, 7)]
    assert (
        set(filesystem.children(spark, get_checkpoint_root(spark)))
        <= initial_checkpoints
    )


STREAMED_TABLES = {
    "stream_ingest_transcript": "events",
    "stream_label_receipts": "labels",
    "stream_customer_spend": "streamed_spend",
    "stream_daily_funnel": "funnel",
    "stream_score_requests": "predictions",
    "stream_prediction_quality": "confusion",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_query_resumes_after_second_batch_fails(
    spark, messy_dir, store, stop_once, name
):
    run_query = partial(all_queries()[name], spark, messy_dir, store.root)
    target = getattr(store, STREAMED_TABLES[name])
    stop_once(target.path, after_commit=False, skip_commits=1)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_query()
    assert target.version == 1

    if name == "stream_score_requests":
        model = ResponseModel.load(spark, f"{store.root}/model")
        expected = model.score(table(spark, messy_dir, "score_requests")).toArrow()
    else:
        expected = run_statement_as_arrow(name, messy_dir)
    assert_same_rows(run_query(), expected)
    final_version = target.version
    assert_same_rows(run_query(), expected)
    assert target.version == final_version


def test_backfill_processes_each_row_exactly_once_across_batches(spark, tmp_path):
    batches = []

    def job(stream):
        return stream.writeStream.foreachBatch(
            lambda batch, _: batches.append(to_sorted_rows(batch))
        )

    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        backfill(job, str(tmp_path), spark.range(100, numPartitions=1), batches=4)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert len(batches) == 4
    assert sorted(row for batch in batches for row in batch) == to_sorted_rows(
        spark.range(100)
    )
