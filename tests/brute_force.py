"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from html.parser import HTMLParser

import numpy as np
import pandas as pd

from lagwise.sources.tables import READING_COLUMNS
from tests.odd_tables import read_rows


def read_series_frames(data_dir) -> dict[int, pd.DataFrame]:
    """Return a time-ordered DataFrame per series, indexed by row ID, with non-finite values set to NaN."""
    readings = (
        pd.DataFrame(read_rows(data_dir, "readings"))
        .sort_values(["ts", "row_id"])
        .set_index("row_id")
    )
    values = readings[list(READING_COLUMNS)].astype(float)
    return dict(list(values.where(np.isfinite(values)).groupby(readings["series_id"])))


def scaled(df: pd.DataFrame) -> pd.DataFrame:
    return (df - df.min()) / (df.max() - df.min()).replace(0, 1)


def rank_correlations(
    x: pd.Series, y: pd.Series
) -> tuple[int, float | None, float | None]:
    """Return the sample size, Spearman's rho, and Kendall's tau-b computed over all pairs of rows."""
    valid_mask = x.notna() & y.notna()
    x, y = x[valid_mask], y[valid_mask]
    if x.nunique() < 2 or y.nunique() < 2:
        return len(x), None, None
    dx, dy = (
        np.sign(np.subtract.outer(series.to_numpy(), series.to_numpy()))
        for series in (x, y)
    )
    return (
        len(x),
        x.rank().corr(y.rank()),
        (dx * dy).sum() / math.sqrt((dx * dx).sum() * (dy * dy).sum()),
    )


def parse_strict_date(text) -> date | None:
    try:
        return (
            datetime.strptime(text, "%d-%m-%Y").date()
            if re.fullmatch(r"\d\d-\d\d-\d{4}", text)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_csv_table(
    body: str | None,
) -> tuple[list[str], list[list[str | None]]] | None:
    """Return the header and the padded, trimmed records, or None if the CSV is empty or malformed."""
    text = (body or "").replace("\ufeff", "").replace("\r\n", "\n")
    *rows, last_row = [
        row for row in csv.reader(io.StringIO(text + "\nend of file")) if row
    ]
    if (
        last_row != ["end of file"]
        or not rows
        or any(len(row) > len(rows[0]) for row in rows)
    ):
        return None
    na_values = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")
    padded = [row + [""] * (len(rows[0]) - len(row)) for row in rows[1:]]
    return rows[0], [
        [None if field.strip(" ") in na_values else field.strip(" ") for field in row]
        for row in padded
    ]


def number(text: str | None) -> float | None:
    try:
        return (
            float(text)
            if math.isfinite(float(text)) and re.fullmatch(r"[-+.\deE]+", text)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_draw_file(body: str | None) -> tuple:
    """Parse a JSON draw file into (status, game, date, weekday, winning numbers, special numbers)."""
    try:
        record = json.loads(body)
    except (TypeError, ValueError):
        record = None
    winning = record.get("winning_numbers") if isinstance(record, dict) else None
    if not isinstance(record, dict):
        error_status = "bad_json"
    elif not isinstance(record.get("game"), str):
        error_status = "bad_game"
    elif not parse_strict_date(record.get("date")):
        error_status = "bad_date"
    elif not isinstance(winning, list) or any(
        type(ball) not in (str, int, type(None)) for ball in winning
    ):
        error_status = "bad_numbers"
    else:
        raw_specials = (
            record["special_numbers"]
            if isinstance(record.get("special_numbers"), list)
            else []
        )
        specials = [
            ball and (_text(ball.get("value")), ball.get("type"))
            for ball in raw_specials
        ]
        draw_date = parse_strict_date(record["date"])
        weekday = record.get("day_of_week")
        return (
            "ok",
            record["game"],
            draw_date,
            weekday,
            list(map(_text, winning)),
            specials,
        )
    return error_status, None, None, None, None, None


def _text(value) -> str | None:
    return None if value is None else str(value)


class _Node:
    def __init__(self, tag: str = "", classes=()):
        self.tag = tag
        self.classes = classes
        self.children = []

    def find_all(self, tag: str, css_class: str) -> list["_Node"]:
        matches = []
        for child in (child for child in self.children if isinstance(child, _Node)):
            matches += [child] * (
                child.tag == tag and css_class in child.classes
            ) + child.find_all(tag, css_class)
        return matches

    def text(self) -> str:
        return "".join(
            child.text() if isinstance(child, _Node) else child.strip()
            for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [_Node()]

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, (dict(attrs).get("class") or "").split())
        self.open[-1].children.append(node)
        if tag not in ("img", "meta", "br"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_page_blocks(
    page_html: str,
) -> list[tuple[str, list[tuple[str, str | None]] | None]]:
    """Return (title, balls) for each titled game block, where each ball is (text, special type)."""
    builder = _TreeBuilder()
    builder.feed(re.sub(r"<[^<>]*\Z", "", page_html))
    builder.close()
    blocks = []
    for block in builder.open[0].find_all("div", "game-block"):
        titles = block.find_all("a", "game-title")
        containers = block.find_all("div", "game-scores")
        spans = containers[0].find_all("span", "score") if containers else []
        balls = [
            (
                span.text(),
                min({"special1", "special2"} & set(span.classes), default=None),
            )
            for span in spans
        ]
        if titles:
            blocks.append((titles[0].text(), balls if containers else None))
    return blocks


def read_sorted_fetches(data_dir) -> list[dict]:
    return sorted(
        read_rows(data_dir, "result_pages"),
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
    )


def is_usable(fetch: dict) -> bool:
    return (
        fetch["html"] is not None
        and fetch["http_status"] is not None
        and fetch["http_status"] < 400
    )


def extract_page_draw(fetch: dict, game: str) -> tuple[str, list | None, list | None]:
    """Extract (status, winning numbers, special numbers) for a game from a fetched page."""
    if fetch["page_date"].weekday() not in (2, 6):
        return "skipped", None, None
    if not is_usable(fetch):
        return "error", None, None
    matches = [
        balls for title, balls in parse_page_blocks(fetch["html"]) if game in title
    ]
    for balls in (balls for balls in matches if balls is not None):
        return (
            "success",
            [text for text, kind in balls if not kind],
            [ball for ball in balls if ball[1]],
        )
    return "no_scores" if matches else "not_found", None, None


def collect_page_draws(data_dir) -> dict[tuple, list[tuple]]:
    """Group the fetch ID and numbers of each extracted draw by (site, target game, date), oldest fetch first."""
    draws = defaultdict(list)
    targets = read_rows(data_dir, "crawl_targets")
    for fetch in read_sorted_fetches(data_dir):
        for game in {
            target["game"]
            for target in targets
            if target["site_id"] == fetch["site_id"]
        }:
            status, *balls = extract_page_draw(fetch, game)
            if status == "success":
                draws[fetch["site_id"], game, fetch["page_date"]].append(
                    (fetch["fetch_id"], *balls)
                )
    return draws


def simulate_crawls(data_dir) -> list[tuple[dict, list[tuple], bool]]:
    """Return each valid target, its visits, and whether consecutive misses stopped the crawl.

    Each visit is a date followed by the result of :func:`extract_page_draw`.
    """
    latest_fetches = defaultdict(lambda: None)
    for fetch in filter(is_usable, read_sorted_fetches(data_dir)):
        latest_fetches[fetch["site_id"], fetch["page_date"]] = fetch
    crawls = []
    for target in read_rows(data_dir, "crawl_targets"):
        if not (start := parse_strict_date(target["start_date"])):
            continue
        n_days = (start - date(target["end_year"] or 2006, 1, 1)).days + 1
        draw_dates = [
            day
            for day in (start - timedelta(offset) for offset in range(n_days))
            if day.weekday() in (2, 6)
        ]
        fetches = [latest_fetches[target["site_id"], day] for day in draw_dates]
        visits = [
            (
                day,
                *(
                    extract_page_draw(fetch, target["game"])
                    if fetch
                    else ("error", None, None)
                ),
            )
            for day, fetch in zip(draw_dates, fetches)
        ]
        status_codes = "".join(
            {"not_found": "m", "error": "e"}.get(status, "f")
            for _, status, _, _ in visits
        )
        miss_streak = re.search("m(e*m){11}", status_codes)
        crawls.append(
            (
                target,
                visits[: miss_streak.end()] if miss_streak else visits,
                bool(miss_streak),
            )
        )
    return crawls
