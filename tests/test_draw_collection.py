"""Test page parsing, crawling, draw file ingestion and the draw store against pure Python reference implementations."""

import csv
import json
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from lagwise.draws.markup import PageLayout, game_blocks, parse_blocks
from lagwise.draws.records import WINNING_SLOTS
from lagwise.plans import collect, draws
from lagwise.sources.outputs import OutputFolder
from tests import brute_force
from tests.compare import assert_same_rows
from tests.odd_tables import START, read_rows, result_pages, write_table

TITLED_BLOCK_HTML = "<div class=game-block><a class=game-title>T</a>"


def read_csv_records(folder: str) -> list[dict]:
    texts = (path.read_text("utf-8") for path in Path(folder).rglob("part-*"))
    return [
        record
        for text in texts
        for record in csv.DictReader(text.splitlines(keepends=True))
    ]


# These malformed HTML samples are synthetic.
@pytest.mark.parametrize(
    "rest, balls",
    [
        ("<div class=game-scores><span class=score>1<span class=score>2", ["12", "2"]),
        ("<div class=game-scores><span class=score>1</span><span class=sco", ["1"]),
        (
            "<div class=game-scores><span class=score>1</div><span class=score>2</span>",
            ["1"],
        ),
        (
            "<div class=game-scores></p><span title='a>b' class=score> 1 <!-- x --> 2 < 3</span>",
            ["12 < 3"],
        ),
        (
            "<div class=game-scores><span data-class=score>1</span><span class='score'/>2",
            [""],
        ),
        ("<!-- never closed <div class=game-scores><span class=score>1", None),
        (
            "<SCRIPT>'<div class=game-scores>'</SCRIPT></div><div class=game-scores>",
            None,
        ),
    ],
)
def test_parses_malformed_html(rest, balls):
    [block] = parse_blocks(TITLED_BLOCK_HTML + rest)
    assert balls == (block["balls"] and [ball["value"] for ball in block["balls"]])


def test_parses_custom_page_layout():
    layout = PageLayout(
        ("section", "draw"), ("h2", "name"), ("ul", "balls"), ("li", "ball")
    )
    page = (
        "<section class=draw><h2 class=name>T</h2><ul class=balls><li class=ball>4</li></ul></section>"
        + TITLED_BLOCK_HTML
    )
    assert parse_blocks(page, layout) == [
        {"title": "T", "balls": [{"value": "4", "type": None}]}
    ]


def test_draw_extraction_matches_reference(spark, any_tables):
    target_games = {
        (target["site_id"], target["game"])
        for target in read_rows(any_tables, "crawl_targets")
    }
    expected = [
        (
            fetch["fetch_id"],
            game,
            site_id,
            fetch["page_date"],
            *brute_force.extract_page_draw(fetch, game),
        )
        for fetch in read_rows(any_tables, "result_pages")
        for site_id, game in target_games
        if site_id == fetch["site_id"]
    ]
    assert_same_rows(collect.page_draw_extraction(spark, any_tables), expected)


def test_draw_conflicts_match_reference(spark, any_tables):
    expected = []
    for key, page_draws in brute_force.collect_page_draws(any_tables).items():
        versions = {str(draw[1:]) for draw in page_draws}
        if len(versions) > 1:
            expected.append(
                (*key, len(page_draws), len(versions), *page_draws[0], *page_draws[-1])
            )
    assert_same_rows(collect.page_draw_conflicts(spark, any_tables), expected)


def test_game_catalog_matches_reference(spark, any_tables):
    occurrences_by_game = defaultdict(list)
    for fetch in filter(brute_force.is_usable, read_rows(any_tables, "result_pages")):
        for title, balls in brute_force.parse_page_blocks(fetch["html"]):
            occurrences_by_game[fetch["site_id"], title].append(
                (fetch["page_date"], balls)
            )
    expected = []
    for key, occurrences in occurrences_by_game.items():
        days, balls = zip(*occurrences)
        max_balls = max(len(block_balls or []) for block_balls in balls)
        expected.append(
            (
                *key,
                len(occurrences),
                balls.count(None),
                len(set(days)),
                min(days),
                max(days),
                max_balls,
            )
        )
    assert_same_rows(collect.page_game_catalog(spark, any_tables), expected)


@pytest.mark.parametrize("limit", [2, 1000])
def test_crawl_stop_points_match_reference(spark, any_tables, set_group_limit, limit):
    set_group_limit(limit)
    expected = []
    for target, visits, stopped in brute_force.simulate_crawls(any_tables):
        statuses = [status for _, status, _, _ in visits]
        n_misses = statuses.count("not_found")
        n_errors = statuses.count("error")
        stop_date = visits[-1][0] if stopped else None
        expected.append(
            (
                target["target_id"],
                stop_date,
                len(visits) - n_misses - n_errors,
                n_misses,
                n_errors,
            )
        )
    assert_same_rows(collect.crawl_stop_points(spark, any_tables), expected)


def test_backfill_is_idempotent(spark, any_tables, tmp_path):
    expected = [
        (target["target_id"], day, target["game"], f"{day:%A}", winning, special)
        for target, visits, _ in brute_force.simulate_crawls(any_tables)
        for day, status, winning, special in visits
        if status == "success"
    ]
    for _ in range(2):
        assert_same_rows(
            collect.crawl_backfill_run(spark, any_tables, tmp_path), expected
        )
    snapshot = OutputFolder(spark, tmp_path).current()
    assert_same_rows(
        snapshot.read("draws"),
        [(row[0], f"{row[1]:%d-%m-%Y}", *row[2:]) for row in expected],
    )
    assert len(read_csv_records(snapshot.path("draws_csv"))) == len(expected)


def test_backfill_respects_start_date_and_reports_invalid_dates(
    spark, odd_tables, tmp_path
):
    draws_df = collect.crawl_backfill_run(
        spark, odd_tables, tmp_path / "a", start_date="03-01-2024", end_year=2024
    )
    assert {row.draw_date for row in draws_df.collect()} == {date(2024, 1, 3)}
    assert collect.crawl_backfill_run(
        spark, odd_tables, tmp_path / "b", start_date="soon"
    ).isEmpty()
    snapshot = OutputFolder(spark, tmp_path / "b").current()
    assert snapshot.read("bad_requests").count() == len(
        read_rows(odd_tables, "crawl_targets")
    )
    assert not list(Path(snapshot.path("draws_csv")).rglob("part-*"))


def test_crawl_parses_only_visited_pages(spark, tmp_path, monkeypatch):
    def parse_or_raise(html_col):
        return game_blocks(
            when(col(html_col) == "unwanted", raise_error("parsed in vain")).otherwise(
                col(html_col)
            )
        )

    monkeypatch.setattr("lagwise.draws.pages.game_blocks", parse_or_raise)
    day = date(2024, 6, 30)
    page = result_pages()[1][-1]
    superseded = (1, day)
    untargeted = (2, day)
    too_old = (1, date(2023, 12, 31))
    too_new = (1, date(2024, 7, 3))
    fetches = [
        (*page_key, "unwanted")
        for page_key in (superseded, untargeted, too_old, too_new)
    ] + [(1, day, page)]
    write_table(
        tmp_path,
        "result_pages",
        [(n, START, *row[:2], "url", 200, row[2]) for n, row in enumerate(fetches)],
    )
    write_table(tmp_path, "crawl_targets", [(1, 1, "Pick 3", "30-06-2024", 2024)])
    assert collect.crawl_backfill_run(spark, tmp_path).count() == 1


def test_json_ingest(spark, any_tables, tmp_path):
    files = [
        (file, brute_force.parse_draw_file(file["body"]))
        for file in read_rows(any_tables, "draw_files")
    ]
    expected = [(file["file_id"], *parsed) for file, parsed in files]
    assert_same_rows(collect.draw_json_ingest(spark, any_tables, tmp_path), expected)
    quarantine_df = (
        OutputFolder(spark, tmp_path)
        .current()
        .read("quarantine")
        .select("file_id", "body", "reason")
    )
    assert_same_rows(
        quarantine_df,
        [
            (file["file_id"], file["body"], parsed[0])
            for file, parsed in files
            if parsed[0] != "ok"
        ],
    )


def test_json_ingest_from_folder(spark, tmp_path):
    record = {"date": "03-12-2025", "game": "Más", "winning_numbers": ["05"]}
    (tmp_path / "draw.json").write_text(
        json.dumps(record, indent=4, ensure_ascii=False), encoding="utf-8"
    )
    ingested_df = collect.draw_json_ingest(spark, str(tmp_path), from_folder=True)
    assert_same_rows(
        ingested_df.drop("file_id"),
        [("ok", "Más", date(2025, 12, 3), None, ["05"], [])],
    )


def test_store_upsert_is_idempotent(spark, any_tables, tmp_path):
    versions_by_key = defaultdict(list)
    for record in read_rows(any_tables, "draws"):
        if record["game"] is not None and (
            day := brute_force.parse_strict_date(record["date_text"])
        ):
            balls = record["winning_numbers"] or [], record["special_numbers"] or []
            versions_by_key[record["game"], day].append(
                (record["saved_at"], False, record["record_id"], *balls)
            )
    for file in read_rows(any_tables, "draw_files"):
        status, game, day, _, *balls = brute_force.parse_draw_file(file["body"])
        if status == "ok":
            versions_by_key[game, day].append(
                (file["saved_at"], True, file["file_id"], *balls)
            )
    expected = []
    for key, versions in versions_by_key.items():
        saved_at, from_file, _, *balls = max(versions, key=lambda version: version[:3])
        change_type = (
            "inserted"
            if all(version[1] for version in versions)
            else "replaced" if from_file else "kept"
        )
        expected.append((*key, saved_at, *balls, change_type))
    for _ in range(2):
        assert_same_rows(
            collect.draw_store_upsert(spark, any_tables, tmp_path), expected
        )


def test_store_upsert_retains_draws_missing_from_source(spark, odd_tables, tmp_path):
    before = collect.draw_store_upsert(spark, odd_tables, tmp_path / "store").collect()
    write_table(tmp_path, "draws", [])
    body = json.dumps({"date": "01-01-2020", "game": "New", "winning_numbers": []})
    write_table(tmp_path, "draw_files", [(1, START, "a.json", body)])
    after = collect.draw_store_upsert(spark, tmp_path, tmp_path / "store").collect()
    assert_same_rows(
        after, [*before, ("New", date(2020, 1, 1), START, [], [], "inserted")]
    )
    rewritten_partitions = Path(
        OutputFolder(spark, tmp_path / "store").current().path("draws")
    ).glob("_part=*")
    assert [path.name for path in rewritten_partitions] == ["_part=2020"]


def test_csv_export_round_trips_with_per_game_headers(spark, odd_tables, tmp_path):
    exported_rows = draws.draw_csv_export(spark, odd_tables, tmp_path).collect()
    expected = [
        next(csv.DictReader([row.csv_header, row.csv_line])) for row in exported_rows
    ]
    assert_same_rows(
        read_csv_records(OutputFolder(spark, tmp_path).current().path("draws_csv")),
        expected,
    )
