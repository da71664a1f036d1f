"""Tests for streaming jobs under crashes, batch replays and late-arriving data."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_edge_case_export
from tests.support import (
    assert_same_rows,
    parse_utc,
    sorted_column_values,
    run_concurrently,
    document,
    event,
    feed,
    line,
    rows,
    run_sql,
    silver,
    upload_to_bronze,
)
from viewmill.operators import joins
from viewmill.operators.rfm import build_gold, segment_customers
from viewmill.plans import maintenance
from viewmill.plans.silver import add_player_fields
from viewmill.sources.export import FEED_TODAY, LOGGED_PERIOD, TODAY, Export, Sandbox
from viewmill.streaming import queries, sql
from viewmill.streaming.alerts import InactivityAlerts, NewDeviceAlerts, WinBacks
from viewmill.streaming.gold import DashboardStream, GoldStream, publish_streamed_gold
from viewmill.streaming.ingest import (
    LateLineRouter,
    SilverStream,
    WatermarkedSilverStream,
)
from viewmill.streaming.job import replay
from viewmill.streaming.visits import CustomerVisits
from viewmill.streaming.windows import RegionWindows, SlidingWeek

EXPECTED_TABLE_SQL = {
    SilverStream: sql.FIRST_LANDED_EVENTS,
    LateLineRouter: sql.LATE_LINES,
    GoldStream: sql.CURRENT_GOLD,
    DashboardStream: f"""
        SELECT region, rfm_segment, count(*) AS customers, sum(frequency)::BIGINT AS events,
               sum(total_duration_sec)::BIGINT AS total_duration_sec
        FROM ({sql.CURRENT_GOLD}) GROUP BY ALL""",
    RegionWindows: sql.REGION_WINDOWS,
    SlidingWeek: sql.SLIDING_WEEK,
    CustomerVisits: sql.CUSTOMER_VISITS,
    NewDeviceAlerts: sql.NEW_DEVICES,
    InactivityAlerts: sql.INACTIVITY_ALERTS,
    WinBacks: sql.WIN_BACKS,
}


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return Export(
        spark, write_edge_case_export(tmp_path_factory.mktemp("export"), seed=2)
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that runs a job on one batch and returns its result table."""

    def process_batch(job, batch_df, today=TODAY):
        batch_df.write.mode("append").parquet(str(tmp_path / "feed"))
        job.catch_up(
            spark.readStream.schema(batch_df.schema).parquet(str(tmp_path / "feed"))
        )
        return job.result(today)

    return process_batch


def run_with_batch_replays(export, job_class):
    """Return a job's result after each batch is applied, fails before its commit, and is replayed."""
    lake = Sandbox(export.spark, export.data_dir).lake
    job_dir = lake.streams / "job"
    job_args = {
        SilverStream: [lake.silver],
        InactivityAlerts: [LOGGED_PERIOD.first, LOGGED_PERIOD.last],
        WinBacks: [segment_customers(export.silver_events(), TODAY), LOGGED_PERIOD.end],
    }.get(job_class, [])

    class CrashingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("power cut")

    def crash_and_resume(stream_df):
        with pytest.raises(StreamingQueryException, match="power cut"):
            CrashingJob(job_dir, *job_args).catch_up(stream_df)
        job_class(job_dir, *job_args).catch_up(stream_df)

    source = (
        (export.silver_events(), "ingested_at")
        if job_class.reads_silver
        else (export.bronze_lines(), "landed_at")
    )
    replay(*source, crash_and_resume, batches=4)
    return job_class(job_dir, *job_args).result(TODAY).toArrow()


@pytest.fixture(scope="module")
def tables_after_crashes(export, selected):
    with pytest.MonkeyPatch.context() as patch:
        # Simulate a very large batch: key filters have many false positives, and nothing is small enough to broadcast.
        patch.setattr(joins, "FILTER_WORDS", 1)
        patch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        return run_concurrently(
            lambda job_class: run_with_batch_replays(export, job_class),
            selected("kind"),
        )


@pytest.mark.parametrize("kind", EXPECTED_TABLE_SQL, ids=lambda kind: kind.__name__)
def test_batch_replay_after_crash_is_idempotent(export, tables_after_crashes, kind):
    assert_same_rows(
        tables_after_crashes[kind].result(),
        run_sql(export.data_dir, EXPECTED_TABLE_SQL[kind]),
    )


def test_silver_stream_ingests_new_files_and_keeps_first_event_version(lake, folder):
    job = SilverStream(folder, lake.silver)
    job.catch_up(lake.bronze.stream())
    upload_to_bronze(
        lake, "20250910/120000.json", document("a"), document("a"), document("b")
    )
    job.catch_up(lake.bronze.stream())
    upload_to_bronze(
        lake,
        "20250910/120500.json",
        document("b", TotalDuration=99),
        document("c", "2025-01-01T00:00:00"),
    )
    job.catch_up(lake.bronze.stream())
    assert rows(lake.silver.read(), "event_id", "total_duration_sec") == [
        ("a", 60),
        ("b", 60),
        ("c", 60),
    ]


def test_events_behind_watermark_are_routed_to_late_table(spark, lake, folder, deliver):
    def make_batch(**event_times):
        return feed(
            spark,
            [
                line(document(event_id, f"2025-09-{time}:00"))
                for event_id, time in event_times.items()
            ]
            * 2,
        )

    job = WatermarkedSilverStream(folder, lake.silver, since=parse_utc("2025-09-08"))
    deliver(job, make_batch(a="10T10:00", b="10T10:05", before_start="07T10:00"))
    loaded_df = deliver(
        job, make_batch(b="10T10:05", c="10T09:56", too_late="10T09:00")
    )
    assert sorted_column_values(loaded_df, "event_id") == ["a", "b", "c"]
    late_df = job.late.read_versions()
    assert (
        sorted_column_values(late_df, "event_id")
        == ["before_start"] * 2 + ["too_late"] * 2
    )
    assert len(set(sorted_column_values(late_df, "line_id"))) == 4


def test_watermark_routing_is_independent_of_batch_count(export):
    def run_job(num_batches):
        lake = Sandbox(export.spark, export.data_dir).lake
        job = WatermarkedSilverStream(
            lake.streams / "job", lake.silver, since=LOGGED_PERIOD.end
        )
        replay(export.bronze_lines(), "landed_at", job.catch_up, num_batches)
        return rows(job.result(TODAY)), rows(
            job.late.read_versions(), "event_id", "line_id"
        )

    (loaded_rows, late_rows), multi_batch_result = (
        future.result() for future in run_concurrently(run_job, [1, 4]).values()
    )
    assert loaded_rows and late_rows and (loaded_rows, late_rows) == multi_batch_result
    expected_ids = sorted_column_values(
        run_sql(export.data_dir, sql.FIRST_LANDED_EVENTS), "event_id"
    )
    assert {row[0] for row in loaded_rows + late_rows} == set(expected_ids)


def test_future_dated_event_does_not_close_inactivity_alerts(spark, folder, deliver):
    events = [
        event("2025-06-02"),
        event("2036-02-07", ingested_at=parse_utc("2025-08-30")),
    ]
    alerts = deliver(
        InactivityAlerts(folder, LOGGED_PERIOD.first), silver(spark, events)
    )
    assert sorted_column_values(alerts, "returned_on") == [None, None]


def test_late_line_router_preserves_marker_across_batch_without_valid_events(
    spark, folder, deliver
):
    job = LateLineRouter(folder)
    deliver(
        job,
        feed(
            spark, [line(document("first", "2025-09-10T12:00:00"), "2025-09-10 12:00")]
        ),
    )
    deliver(job, feed(spark, [line("not a document", "2025-09-10 12:05")]))
    event_times = {
        "late": "2025-09-10T11:50:00",
        "just in time": "2025-09-10T11:50:00.000001",
    }
    late_df = deliver(
        job,
        feed(
            spark,
            [line(document(*item), "2025-09-10 12:10") for item in event_times.items()],
        ),
    )
    assert rows(late_df, "event_id", "marker") == [
        ("late", parse_utc("2025-09-10 12:00"))
    ]
    on_time_rows = rows(job.on_time.read_versions(), "event_id", "date_partition")
    assert on_time_rows == [("first", FEED_TODAY), ("just in time", FEED_TODAY)]


def test_dashboard_stream_upserts_only_batch_customers_and_updates_segment_totals(
    spark, folder, deliver
):
    job = DashboardStream(folder)
    totals = deliver(
        job, silver(spark, [event("2025-07-01"), event("2025-07-01", contract="idle")])
    )
    assert rows(totals) == [("VRN", "Lost", 2, 2, 120)]
    totals = deliver(job, silver(spark, [event("2025-08-31")]))
    assert rows(totals) == [("VRN", "Lost", 1, 1, 60), ("VRN", "New User", 1, 2, 120)]
    assert rows(
        job.customers.changes.read(), "contract", "device_count", "active_days"
    ) == [("C1", 1, 2)]
    assert rows(job.result(date(2026, 1, 1))) == [("VRN", "Lost", 2, 3, 180)]


def test_streamed_gold_matches_full_rebuild_after_appends_and_compaction(spark, lake):
    duplicate_event = event()
    initial_job_dir = lake.follower("gold")
    steps = [
        lambda: lake.silver.append(
            silver(spark, [duplicate_event, event(None, region=None)])
        ),
        lambda: lake.silver.append(
            silver(spark, [duplicate_event, event("2025-06-01", mac="other")])
        ),
        lambda: maintenance.compact(lake.silver),
    ]
    for step in steps:
        assert lake.former_followers() == []
        step()
        publish_streamed_gold(lake, TODAY)
        assert_same_rows(lake.gold.read(), build_gold(lake.silver.read(), TODAY))
    assert lake.former_followers() == [initial_job_dir]


def test_running_stream_reads_initially_empty_silver_and_fails_on_rewrite(spark, lake):
    add_player_fields(lake.silver)
    job = GoldStream(lake.follower("gold"))
    query = job.follow(lake, every="1 second")
    try:
        lake.silver.append(silver(spark, [event()]))
        while not job.customers.changes.versions():
            query.processAllAvailable()
        lake.silver.replace_days(lake.silver.read())
        with pytest.raises(StreamingQueryException, match="silver was rewritten"):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert rows(job.result(TODAY), "frequency", "active_days") == [(1, 1)]


def test_late_event_merges_two_visits(spark, folder, deliver):
    job = CustomerVisits(folder)
    initial_lines = [
        line(document("a", "2025-09-08T23:00:00")),
        line(document("a", "2025-09-09T01:00:00", Mac="other")),
    ]
    assert deliver(job, feed(spark, initial_lines)).count() == 2
    merged_visits = deliver(
        job, feed(spark, [line(document("b", "2025-09-09T00:00:00"))])
    )
    assert rows(merged_visits) == [
        ("C1", parse_utc("2025-09-08 23:00"), parse_utc("2025-09-09 01:00"), 2, 2)
    ]


def test_short_visits_merge_into_long_visit_without_rewriting_its_lines(
    spark, folder, deliver
):
    def make_batch(*records):
        return feed(
            spark,
            [
                line(document(event_id, f"2025-09-{time}:00", Mac=mac))
                for event_id, time, mac in records
            ],
        )

    job = CustomerVisits(folder)
    long_visit = [(f"e{hour}", f"09T{hour:02}:00", "A") for hour in range(1, 20)]
    deliver(
        job,
        make_batch(*long_visit, ("e1", "08T23:00", "B"), ("apart", "08T21:00", None)),
    )
    deliver(job, make_batch(("bridge", "09T00:00", "A")))
    visits = deliver(
        job, make_batch(("e2", "08T22:00", "B"), ("apart", "09T19:30", "C"))
    )
    assert rows(visits) == [
        ("C1", parse_utc("2025-09-08 21:00"), parse_utc("2025-09-09 19:30"), 21, 3)
    ]
    assert rows(job.log.table.read().groupBy("batch_id").count()) == [
        (0, 21),
        (1, 2),
        (2, 3),
    ]


def test_inactivity_alerts_fire_without_new_input_and_are_retracted_by_late_event(
    spark, folder, deliver
):
    job = InactivityAlerts(folder, LOGGED_PERIOD.first)
    assert deliver(
        job, silver(spark, [event("2025-07-01")]), today=date(2025, 7, 14)
    ).isEmpty()
    assert sorted_column_values(job.result(date(2025, 8, 1)), "alert_day") == [
        date(2025, 7, 15),
        date(2025, 8, 1),
    ]
    corrected_alerts = deliver(
        job, silver(spark, [event("2025-07-30")]), today=date(2025, 8, 1)
    )
    assert rows(corrected_alerts) == [
        ("C1", date(2025, 7, 1), 14, date(2025, 7, 15), date(2025, 7, 30))
    ]
