"""Streaming jobs produce the same table regardless of micro-batch boundaries, interruptions and restarts."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from lagwise.cli import jobs
from lagwise.models.forecaster import Forecaster
from lagwise.sources import storage
from lagwise.sources.keyed_table import KeyedTable
from lagwise.sources.outputs import OutputFolder
from lagwise.sources.tables import read_series
from lagwise.specs import sql_specs
from lagwise.streaming import scoring, upserts
from lagwise.streaming.runner import TRIGGER_SETTING
from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import build_all_tables, read_rows, write_table


@pytest.fixture
def interrupted(spark, tmp_path, monkeypatch):
    """Return a runner that streams a table as three files, injecting a crash after the second batch's first write."""
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise RuntimeError("made-up crash")

    def run(job, table: str, order=None, **options):
        rows = (
            build_all_tables()[table]
            if order is None
            else sorted(build_all_tables()[table], key=order)
        )
        batch_size = len(rows) // 3 + 1
        write_table(tmp_path, "crawl_targets", build_all_tables()["crawl_targets"])

        def resume():
            return job(
                spark, str(tmp_path), tmp_path / "out", files_per_batch=1, **options
            )

        write_table(tmp_path, table, rows[:batch_size], part=0)
        resume()
        write_table(tmp_path, table, rows[batch_size : 2 * batch_size], part=1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_and_crash)
            resume()
        write_table(tmp_path, table, rows[2 * batch_size :], part=2)
        return resume()

    return run


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_readings_upsert", "readings"),
        ("stream_daily_quality", "readings"),
        ("stream_final_windows", "readings"),
        ("stream_error_metrics", "holdout_pairs"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(interrupted, odd_tables, name, table):
    assert_same_rows(
        interrupted(jobs()[name], table), run_sql(sql_specs()[name], odd_tables)
    )


def test_alerts_preserve_state_across_batches(interrupted, odd_tables):
    alerts = interrupted(
        jobs()["stream_outlier_alerts"], "readings", order=lambda row: (row[3], row[0])
    )
    assert_same_rows(alerts, run_sql(sql_specs()["stream_outlier_alerts"], odd_tables))


def test_alerts_are_independent_of_pending_file_order(spark, odd_tables, tmp_path):
    rows = build_all_tables()["readings"]
    for part in range(2):
        write_table(tmp_path, "readings", rows[part::2], part)
    alerts = jobs()["stream_outlier_alerts"](
        spark, tmp_path, tmp_path / "out", files_per_batch=1
    )
    assert_same_rows(alerts, run_sql(sql_specs()["stream_outlier_alerts"], odd_tables))

    series_id = 2**33 + 10
    ts = min(row[3] for row in rows)
    late = (1, series_id, ts, ts)
    on_time = (2, series_id, ts, max(row[3] for row in rows).replace(year=2030))
    write_table(tmp_path, "readings", [late, on_time], part=2)
    jobs()["stream_outlier_alerts"](spark, tmp_path, tmp_path / "out")
    table = KeyedTable(
        OutputFolder(spark, tmp_path / "out" / "alerts"), ["row_id", "column_name"]
    )
    assert_same_rows(table.history("out_of_order").select("row_id"), [(1,)])


def test_stream_drops_scratch_tables_after_each_batch(spark, odd_tables, tmp_path):
    before = storage.list_names(spark, f"{storage.get_shared_folder(spark)}/lagwise")
    stored = upserts.stream_draw_ingest(spark, odd_tables, tmp_path, files_per_batch=1)
    assert (
        storage.list_names(spark, f"{storage.get_shared_folder(spark)}/lagwise")
        == before
    )
    assert_same_rows(stored, latest_draw_files(odd_tables))


def test_running_stream_processes_files_on_arrival(spark, odd_tables, tmp_path):
    rows = build_all_tables()["readings"]
    landing_dir = tmp_path / "readings.parquet"
    write_table(tmp_path, "readings", rows[:200], part=0)
    write_table(tmp_path / "later", "readings", rows[200:], part=1)
    table = KeyedTable(
        OutputFolder(spark, tmp_path / "out" / "readings"), ["series_id", "ts"]
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while table.last_batch() != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    spark.conf.set(TRIGGER_SETTING, "1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            upserts.stream_readings_upsert, spark, str(tmp_path), tmp_path / "out"
        )
        try:
            wait_for_batch(0)
            (landing_dir / "part-001.parquet").hardlink_to(
                tmp_path / "later" / "readings.parquet" / "part-001.parquet"
            )
            wait_for_batch(1)
        finally:
            spark.conf.unset(TRIGGER_SETTING)
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(
        future.result(), run_sql(sql_specs()["stream_readings_upsert"], odd_tables)
    )


def latest_draw_files(data_dir) -> list[tuple]:
    versions_by_key = defaultdict(list)
    for file in sorted(
        read_rows(data_dir, "draw_files"),
        key=lambda file: (file["saved_at"], file["file_id"]),
    ):
        status, game, day, _, *balls = brute_force.parse_draw_file(file["body"])
        if status == "ok":
            versions_by_key[game, day].append(
                (file["file_id"], file["saved_at"], *balls)
            )
    return [
        (*key, *versions[-1], len(versions))
        for key, versions in versions_by_key.items()
    ]


def latest_page_draws(data_dir) -> list[tuple]:
    return [
        (*key, *draws[-1])
        for key, draws in brute_force.collect_page_draws(data_dir).items()
    ]


def test_draw_ingest(spark, any_tables):
    assert_same_rows(
        upserts.stream_draw_ingest(spark, any_tables), latest_draw_files(any_tables)
    )


def test_draw_ingest_restarts(spark, interrupted, odd_tables, tmp_path):
    stored = interrupted(
        upserts.stream_draw_ingest, "draw_files", order=lambda row: row[2]
    )
    assert_same_rows(stored, latest_draw_files(odd_tables))
    files = read_rows(odd_tables, "draw_files")
    invalid_ids = [
        (file["file_id"],)
        for file in files
        if brute_force.parse_draw_file(file["body"])[0] != "ok"
    ]
    quarantine = KeyedTable(
        OutputFolder(spark, tmp_path / "out" / "quarantine"), ["file_id"]
    )
    assert_same_rows(quarantine.history().select("file_id"), invalid_ids)


def test_page_draws(spark, any_tables):
    assert_same_rows(
        upserts.stream_page_draws(spark, any_tables), latest_page_draws(any_tables)
    )


def test_page_draws_restart_with_newer_fetches_first(interrupted, odd_tables):
    stored = interrupted(
        upserts.stream_page_draws, "result_pages", order=lambda row: -row[0]
    )
    assert_same_rows(stored, latest_page_draws(odd_tables))


def batch_forecasts(spark, model_dir, data_dir):
    forecasts = Forecaster.load(
        OutputFolder(spark, model_dir).current(), read_series(spark, data_dir)
    ).next_row()
    return forecasts.select(
        "series_id", "column_name", "row_index", "last.row_id", "prediction"
    )


def test_forecast_stream_trains_models_only_once(
    spark, any_tables, tmp_path, a_task_per_model
):
    for _ in range(2):
        streamed = scoring.stream_next_step_forecast(spark, any_tables, tmp_path)
    assert OutputFolder(spark, tmp_path / "model").current().number == 1
    assert_same_rows(streamed, batch_forecasts(spark, tmp_path / "model", any_tables))
    expected = [
        (key, name, len(frame) + 1, frame.index[-1])
        for key, frame in brute_force.read_series_frames(any_tables).items()
        for name in frame.dropna(axis=1, how="all")
        if len(frame) >= 15
    ]
    assert_same_rows(streamed.drop("prediction"), expected)
