"""Check that streaming jobs match batch results despite restarts, replayed batches and late duplicates."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rehome import streaming
from rehome.expected import expected_sql
from rehome.jobs import JOBS
from rehome.operators.versions import max_per_key
from rehome.schema import Table, columns
from rehome.sources.folders import FolderStore
from rehome.sources.tables import (
    FIELDS,
    MAJOR_VALUES,
    REVISIONS,
    SEARCH_INDEX,
    TERM_NODES,
)
from rehome.streaming import live
from rehome.streaming.counts import LIVE_DEGREES
from rehome.streaming.feeds import FolderFeed
from tests.sites import generate_edge_case_site
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    side_by_side,
    write_site,
)


class FailBeforeCommitStore(FolderStore):
    """A store that writes a micro-batch, then fails before the stream commits it to the checkpoint."""

    def append(self, table, df, number=None):
        super().append(table, df, number)
        raise InterruptedError("stopped on purpose")


def write_feed_batch(feed_dir: Path, site_data: dict, part: int) -> None:
    """Write half of each table's rows to the feed. The second half adds duplicates for tables without a key."""
    for table in (REVISIONS, FIELDS, MAJOR_VALUES, SEARCH_INDEX, TERM_NODES):
        rows = random.Random(table.name).sample(site_data[table], len(site_data[table]))
        duplicates = rows[:40] if part and not table.key else []
        (feed_dir / table.name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(table.columns, rows[part::2] + duplicates),
            feed_dir / table.name / f"{part}.parquet",
        )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    site_data = generate_edge_case_site(seed=2)
    site = write_site(base_dir / "source", site_data)

    def check_job(job):
        feed_dir = base_dir / job / "feed"
        target = base_dir / job / "target"
        write_feed_batch(feed_dir, site_data, 0)
        JOBS[job](spark, site, target, FolderFeed(feed_dir))
        write_feed_batch(feed_dir, site_data, 1)
        with pytest.raises(Exception, match="stopped on purpose"):
            JOBS[job](
                spark, site, FailBeforeCommitStore(spark, target), FolderFeed(feed_dir)
            )
        assert_matches_sql(
            JOBS[job](spark, site, target, FolderFeed(feed_dir)),
            site,
            expected_sql(JOBS[job]),
        )

    with side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("job", streaming.__all__)
def test_stream_resumes_without_data_loss_or_duplicates(outcomes, job):
    outcomes[job].result()


SCORES = live.LiveTable(
    Table("scores", columns(id="bigint", score="bigint")),
    merge=lambda df: max_per_key(df, ["id"], "score"),
)


def test_long_stream_is_compacted_and_ignores_replayed_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live, "FEW_VERSIONS", 3)
    store = FolderStore(spark, tmp_path)
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        SCORES.apply(
            store,
            create_df(spark, "id bigint, score bigint", [(batch_id % 2, batch_id)]),
            batch_id,
        )
        assert len(store.current(SCORES.table)) <= 2
    assert_rows_equal(SCORES.read(store), [(0, 4), (1, 5)])
    assert len(store.superseded(SCORES.table)) == 3


def test_small_change_does_not_rewrite_a_large_table(spark, tmp_path):
    store = FolderStore(spark, tmp_path)
    SCORES.apply(store, spark.range(50_000).selectExpr("id", "0 AS score"), 0)
    SCORES.apply(store, create_df(spark, "id bigint, score bigint", [(7, 1)]), 1)
    SCORES.settle(store)
    assert store.superseded(SCORES.table) == []
    assert_rows_equal(SCORES.read(store).filter("id = 7"), [(7, 1)])


def test_file_with_old_mtime_is_ingested(spark, tmp_path):
    site_data = generate_edge_case_site()
    feed_dir = tmp_path / "feed"
    site = write_site(tmp_path / "source", site_data)
    for part, mtime in enumerate((1_500_000_000, 1_000_000_000)):
        write_feed_batch(feed_dir, site_data, part)
        os.utime(feed_dir / FIELDS.name / f"{part}.parquet", (mtime, mtime))
        result_df = streaming.stream_post_attributes(
            spark, site, tmp_path / "target", FolderFeed(feed_dir)
        )
    assert_matches_sql(result_df, site, expected_sql(streaming.stream_post_attributes))


def test_polling_job_ingests_files_as_they_arrive(spark, tmp_path):
    input_dir = tmp_path / "feed" / SEARCH_INDEX.name
    store = FolderStore(spark, tmp_path / "target")
    input_dir.mkdir(parents=True)
    feed = FolderFeed(input_dir.parent, poll_seconds=1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_degree_links, spark, tmp_path, store, feed
        )
        try:
            for sid in (1, 2):
                rows = [(1, "graduate", "field_15"), (sid, "GRADUATE", "field_15")]
                pq.write_table(
                    create_arrow_table(SEARCH_INDEX.columns, rows), tmp_path / "next"
                )
                (tmp_path / "next").rename(input_dir / f"{sid}.parquet")
                deadline = time.monotonic() + 120
                while (
                    len(store.current(LIVE_DEGREES.table)) < sid
                    and not future.done()
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.2)
                assert_rows_equal(
                    LIVE_DEGREES.read(store),
                    [(node_id, "Graduate") for node_id in range(1, sid + 1)],
                )
        finally:
            for query in spark.streams.active:
                query.stop()
