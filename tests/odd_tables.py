"""Small test tables covering edge cases. All data is synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lagwise.sources.tables import SCHEMAS

START = datetime(2024, 3, 9)
NAN, INF = math.nan, math.inf

_OTHER_SCHEMAS = {
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "lineitem": "`unit.price` double, value int, series_id decimal(9,2), note string, shipped boolean, blank double",
}


def write_table(data_dir, name: str, rows: list[tuple], part: int = 0) -> None:
    """Write the rows as one Parquet part file in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL({**SCHEMAS, **_OTHER_SCHEMAS}[name]))
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_dir / f"part-{part:03d}.parquet")


def read_rows(data_dir, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def build_all_tables() -> dict[str, list[tuple]]:
    series_builders = [
        readings,
        run_configs,
        forecast_runs,
        holdout_pairs,
        csv_files,
        events,
        lineitem,
    ]
    return {
        builder.__name__: builder()
        for builder in [
            *series_builders,
            crawl_targets,
            result_pages,
            draws,
            draw_files,
        ]
    }


def readings() -> list[tuple]:
    rng = np.random.default_rng(7)
    rows = []
    for series_index, length in enumerate([1, 2, 3, 8, 14, 15, 16, 17, 55, 130, 260]):
        step = np.arange(length)
        values = np.column_stack(
            [
                150_000 + rng.normal(size=length).cumsum(),
                np.sin(step / 3) + rng.normal(scale=0.1, size=length),
                (
                    np.full(length, 0.1)
                    if series_index % 2
                    else -np.sin(step / 3) + rng.normal(scale=0.2, size=length)
                ),
                (
                    np.full(length, NAN)
                    if series_index % 3 == 0
                    else rng.normal(size=length)
                ),
                (step - 20) * 0.37 + rng.normal(size=length),
                rng.integers(0, 4, length) * rng.choice([1.0, -1.0], length),
            ]
        ).round(4)
        if length > 50:
            values[:3, 0], values[-2:, 4], values[20, 1], values[21, 1] = (
                NAN,
                NAN,
                INF,
                -INF,
            )
            values[30:36] = values[29]
        if length > 100:
            values[40:85, 4] = NAN
            values[90, 1], values[100, 1], values[110, 1] = 900.0, 60.0, 7.0
        event_time = START
        for index, row in enumerate(values.tolist()):
            if index % 23 != 22:
                event_time += timedelta(
                    hours=300 if index == 44 else 7, microseconds=index % 3
                )
            delay = (
                timedelta(days=100)
                if index % 37 == 5
                else timedelta(hours=1 if index % 2 else -2)
            )
            cells = [
                None if math.isnan(value) and index % 2 else value for value in row
            ]
            remark = ["", None, "checked"][index % 3]
            rows.append(
                (
                    2**40 - len(rows),
                    2**33 + series_index,
                    event_time,
                    event_time + delay,
                    *cells,
                    remark,
                )
            )
    return [rows[index] for index in rng.permutation(len(rows))]


def run_configs() -> list[tuple]:
    return [
        (1, "defaults", None, None, None, 4, None, None, None, None),
        (2, "raw units", 3, False, 0.7, 5, 2, 0.3, 5, 0.0),
        (3, "no hold-out", 10, True, 1.0, 3, 3, None, None, None),
        (4, "no window", 0, True, 0.9, 3, 3, 0.1, 20, 0.1),
        (5, "no split", 5, True, NAN, 3, 3, 0.1, 20, 0.1),
        (6, "too long", 400, True, 0.9, 3, 3, 0.1, 20, 0.1),
    ]


def forecast_runs() -> list[tuple]:
    series_id = 2**33 + 10
    issued_at = START + timedelta(hours=7)
    return [
        (
            1,
            series_id,
            1,
            issued_at,
            50,
            0.95,
            ["a", "b, c", "A"],
            [150_000.5, 0.2, NAN],
        ),
        (
            2,
            series_id,
            None,
            issued_at,
            50,
            None,
            ["same", "same", None],
            [150_001.0, None, 0.1, 1.0, 2.0, 3.0, 4.0],
        ),
        (3, series_id, 1, issued_at + timedelta(days=900), 60, 0.9, None, [1.0, INF]),
        (
            4,
            series_id,
            1,
            issued_at + timedelta(days=2),
            50,
            0.99,
            ["late but empty"],
            [],
        ),
        (5, 77, 1, issued_at, 0, 0.99, ["no readings"], [5.0]),
        (6, series_id, 1, issued_at, 70, 0.95, ["x"], None),
    ]


def holdout_pairs() -> list[tuple]:
    rng = np.random.default_rng(8)
    pairs = [
        (1, 3 * step, 1, 5 + rng.normal(), 5 + rng.normal()) for step in range(130)
    ]
    pairs += [(1, 3 * step, 2, 0.0, float(rng.normal())) for step in range(60, 140)]
    pairs += [(2, step, 1, 2.5, 2.5) for step in range(12)]
    pairs += [(2, step, 3, step + 0.1, step + 0.4) for step in range(12)]
    pairs += [
        (3, 1, 1, NAN, 1.0),
        (3, 2, 1, 1.0, None),
        (3, 3, 2, INF, 1.0),
        (99, 1, 0, 1.0, 2.0),
    ]
    rows = [(*pair, START + timedelta(hours=5 * pair[1])) for pair in pairs]
    return rows + rows[::9]


def csv_files() -> list[tuple]:
    rng = np.random.default_rng(9)
    wave = "".join(
        f"2020-{n},{np.sin(n / 2):.3f},7,{rng.normal():.2f},,x,{n}\n" for n in range(90)
    )
    bodies = [
        None,
        "",
        "\n\n",
        "a,b,c,d,e,f",
        '\ufeffa, b ,"c,d",e.f,a,é\r\n+1,02,3.,.4,5e-1, 6 \r\n\r\n1,2\r\nNA,N/A,NaN,nan,null,NULL',
        'i,a,b,c,d,e,f\n"two\nlines",1,2,3,4,5,"6"\n"say ""hi""",1d,inf,1e999,0x1,--,5 kg\n NA ,,,,,,\n',
        'a,b\n1,"never closed\n2,3\n',
        "a,b\n1,2\n1,2,3\n",
        "a;b;c\n1;2;3\n",
        'size,label\n1.0,5" disk\n1,5" disk\n-0,"x"y\n0,xy\n \n""\n',
        "a,b\n" + "".join(f"{n},{n % 3}\n" for n in range(40)) + "9000,1\n",
        "a,b\n1,2\n3,4\n",
        "day,wave,flat,noise,blank,word,count\n" + wave,
        "only\n" + "word\n" * 20,
        "early,late\n" + "1,\n" * 15 + ",\n,2\n",
        "early,never\n" + "1,\n" * 15 + ",\n,\n",
    ]
    versions = ["a\n" + "1\n" * (index // 2 % 9) for index in range(45)]
    return [
        *(
            (index, START, f"uploads/{index % 5}.csv", body)
            for index, body in enumerate(bodies)
        ),
        *(
            (200 - index, START + timedelta(index), "uploads/daily.csv", body)
            for index, body in enumerate(versions)
        ),
    ]


def crawl_targets() -> list[tuple]:
    invalid_start_dates = [
        "31-02-2024",
        "1-3-2024",
        " 30-06-2024",
        "30-06-2024\n",
        "2024-06-30",
        None,
    ]
    return [
        (1, 1, "Año & Más", "30-06-2024", 2024),
        (2, 1, "Año & Más", "30-06-2024", 2024),
        (3, 1, "año", "29-06-2024", 2023),
        (4, 1, "Pick", "02-07-2024", 2024),
        (5, 2, "Pick", "04-01-2006", None),
        (6, 1, "Pick", "30-06-2024", 2025),
        *(
            (10 + index, 1, "Pick", start_date, 2024)
            for index, start_date in enumerate(invalid_start_dates)
        ),
    ]


def result_pages() -> list[tuple]:
    def render_block(title: str, seed: int, scores_class: str = "game-scores") -> str:
        balls = "".join(
            f'<span class="score">&nbsp;{(seed * slot) % 37:02d} </span>'
            for slot in range(1, 7)
        )
        specials = "<SPAN CLASS='special2 score'><b>0</b> 7</SPAN><span class=\"score special2 special1\">9</span>"
        link = f"<a href=/games/ class=game-title>{title}</a>"
        header = f"<div class='card game-block'><div><img src=/logo.png>{link}</div>"
        return f'{header}<div class="{scores_class}"><div><span class="score-label">n</span>{balls}</div>{specials}</div></div>'

    rows = []
    days = [
        day
        for day in (date(2024, 6, 30) - timedelta(offset) for offset in range(180))
        if day.weekday() in (2, 6)
    ]
    for index, day in enumerate(days):
        is_listed = index < 5 or index == 16 or index > 32
        commented_block = f"<!-- {render_block('Año & Más', 1)} -->"
        page = (
            render_block("A&ntilde;o &amp; M&#225;s <i>Noche</i>", index)
            if is_listed
            else commented_block
        )
        page += render_block("Pick", index, "game-scores-pending") + (
            render_block("Pick 3", index) if index % 7 else ""
        )
        page += f"<script>show('{render_block('Pick', 2)}')</script>"
        page += "<div class='game-block-ad'><a class='game-title'>Ad</a></div>"
        rows.append((1, day, 503 if index == 20 else 200, page))
    rows += [
        (1, days[0], 200, render_block("Año & Más", 11)[:-90]),
        (1, days[1], None, None),
        (1, days[2], 200, ""),
        (
            1,
            days[3],
            200,
            "<div class=game-block><a class=game-title>Año & Más</a><div class=game-scores></div>",
        ),
        (1, date(2024, 6, 28), 200, render_block("Pick", 3)),
        (
            3,
            days[0],
            200,
            "<div class=game-block>no title</div>" + render_block("Unsought", 1),
        ),
    ]
    return [
        (
            index,
            START + timedelta(hours=index // 2),
            site_id,
            day,
            "https://results.example/",
            status,
            page,
        )
        for index, (site_id, day, status, page) in enumerate(rows)
    ]


def draws() -> list[tuple]:
    rng = np.random.default_rng(10)
    specials = [
        {"value": "06", "type": "special2"},
        {"value": "12", "type": "special1"},
    ]
    days = [
        day
        for day in (date(2023, 1, 1) + timedelta(offset) for offset in range(400))
        if day.weekday() in (2, 6)
    ]
    records = []
    for index, day in enumerate(days[:30] + days[31:50] + days[63:]):
        is_stale = index in (8, 9, 40)
        balls = (
            records[-1][3]
            if is_stale
            else [f"{ball:02d}" for ball in sorted(rng.choice(38, 6, False))]
        )
        records.append((f"{day:%d-%m-%Y}", f"{day:%A}", "Pick", balls, specials))
    records += [
        (
            "01-01-2023",
            "Monday",
            "Pick",
            ["01", "01", None, "", "x", "1234567890", "7"],
            specials[:1],
        ),
        ("30-06-2024", "Sunday", "Año & Más", ["1", "2", "3"], None),
        (
            "03-01-2023",
            None,
            'Odd, "game"',
            None,
            [None, {"value": None, "type": "special1"}, {"value": "4", "type": None}],
        ),
        ("04-01-2023", "Wednesday", "pick ", [], []),
        ("08-01-2023", "Sunday", "pick ", [], []),
        ("29-02-2023", "Wednesday", "Pick", ["1"], []),
        ("4-1-2023", "Wednesday", "Pick", ["1"], []),
        (None, None, None, None, None),
    ]
    rows = [
        (index, START + timedelta(days=index // 200), *record)
        for index, record in enumerate(records)
    ]
    return rows + rows[:3]


def draw_files() -> list[tuple]:
    def make_body(**overrides) -> str:
        record = {
            "date": "04-01-2023",
            "day_of_week": "Wednesday",
            "game": "Pick",
            "winning_numbers": ["05", "11"],
        }
        return json.dumps(
            record
            | {"special_numbers": [{"value": "06", "type": "special2"}]}
            | overrides,
            indent=4,
        )

    bodies = [
        make_body(),
        make_body(
            winning_numbers=[5, None, "07"], special_numbers=None, extra={"date": 1}
        ),
        make_body(
            game="Año & Más",
            date="03-07-2024",
            day_of_week=None,
            special_numbers=[None, {"value": 3}],
        ),
        make_body(date="08-01-2023", special_numbers="none", winning_numbers=[]),
        make_body(date="11-01-2023"),
        make_body(game=None),
        make_body(game=7),
        make_body(date="31-04-2023"),
        make_body(winning_numbers="05 11"),
        make_body(winning_numbers=[1.5]),
        make_body(winning_numbers=[True]),
        make_body(winning_numbers=None),
        make_body()[:-1],
        make_body() + " trailing",
        make_body() + "," + make_body(),
        f"[{make_body()}]",
        make_body().replace('"', "'"),
        "{}",
        "null",
        "",
        None,
    ]
    save_times = [
        START - timedelta(days=1) if index == 4 else START
        for index in range(len(bodies))
    ]
    return [
        (index, save_times[index], f"raw/{index % 7}.json", text)
        for index, text in enumerate(bodies)
    ]


def events() -> list[tuple]:
    event_types = ["click", "error", "purchase", "view", "View", None]
    rows = [
        (
            n // 2,
            START + timedelta(minutes=17 * n),
            event_types[n % 6],
            NAN if n % 11 == 0 else n % 13 * 1.5,
        )
        for n in range(300)
    ]
    return [*rows, (1, None, "click", 1.0), *rows[:5]]


def lineitem() -> list[tuple]:
    prices = [NAN, None, INF, *(n * 1.25 for n in range(90))]
    return [
        (price, n % 4, n * 3, [None, "", "ok"][n % 3], n % 2 == 0, None)
        for n, price in enumerate(prices)
    ]
