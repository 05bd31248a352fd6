"""A small edge-case dataset: nulls, NaN, ties, duplicates, skewed keys and malformed text.

All data here, including the corrupted CSV lines, is synthetic.
"""

import csv
import io
import math
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.builders import make_file_lines, make_player, style
from touchline.schema import PLAYER_TYPES

SKEWED_PLAYER_ID = 7
IDS = [-6, -1, 0, *range(1, 90), 2**53 + 1, 2**63 - 1]
START = datetime(2022, 12, 31, 22, tzinfo=UTC)

TAGS = [
    "CM",
    "CM, LW",
    "LW,CM",
    "LW,\t ST, LW",
    "LWB",
    ", ST,",
    "GK",
    "lw",
    "CM, LW ",
    "",
    None,
]
NAMES = [
    "A. Ång",
    "A. Ång",
    'Jo "Ace", Jr',
    " padded ",
    "back\\slash",
    "#1",
    "𝒵",
    "ｚ",
    "",
    None,
]
NOTES = [None, None, None, "two\nlines", "carriage\r\nreturn", '"' * 9, "x" * 20_000]
ESTIMATES = [
    1.0,
    1.25,
    1.5,
    1.5,
    1.51,
    2.0,
    4.75,
    0.0,
    -0.0,
    -0.3,
    math.nan,
    math.inf,
    None,
]
EDGE_CASE_FIELDS = [
    *("23.0", " 23", "67 ", "+5", "-0", "2.5E6", "2.3e1", "75.5", ".5", "5.", "1e999"),
    *(
        "3000000000",
        "70+2",
        "181cm",
        "n/a",
        "NaN",
        "Infinity",
        "0x1F",
        "1d",
        "٢٣",
        "1,5",
        " ",
        "",
    ),
    *("2021-02-28", "2021-02-30", "31/07/2020", "2021-2-3", " 2021-02-28"),
]


def generate_tables():
    rng = Random(5)
    return {
        "players": _generate_players(rng),
        "player_files": _generate_file_lines(rng),
        "player_updates": _generate_updates(rng),
        "scout_requests": _generate_requests(rng),
        "scout_estimates": _generate_estimates(rng),
        "style_templates": _generate_templates(rng),
        "watchlist": [
            {"player_id": i} for i in (None, 404, SKEWED_PLAYER_ID, *IDS[:14], IDS[-1])
        ],
    }


def _random_style(rng):
    """Sample ratings from a coarse grid so that distances tie and fall exactly on thresholds."""
    leading = [rng.choice([50, 50, 52, 56, 62]) for _ in range(3)]
    return rng.choices(
        [
            style(),
            style(*leading),
            style(*leading, rest=51),
            style(*[None] * 6),
            style(rest=None),
        ],
        weights=[6, 10, 2, 1, 1],
    )[0]


def _random_player_record(rng, player_id, edition, update):
    choice = rng.choice
    return make_player(
        player_id,
        edition,
        update,
        choice(TAGS),
        short_name=choice(NAMES),
        long_name=choice(NAMES),
        overall=choice([None, 0, 55, 60, 70, 80, 120]),
        potential=choice([None, 70, 70, 85]),
        value_eur=choice([None, math.nan, -0.0, 0.0, 6.0, 1e5, 2.5e6]),
        wage_eur=choice([None, 500.0, 9000.0]),
        age=choice([None, 17, 24, 122]),
        height_cm=choice([0, 180]),
        league_name=choice([None, "Crown", "crown"]),
        league_level=choice([None, 0, 1, 1, 1, 2, 2, 5, 9]),
        club_team_id=choice([None, 1, 1, 2]),
        club_name=choice(NAMES),
        club_joined_date=choice([None, date(2020, 2, 29)]),
        nationality_id=choice([None, 1, 2]),
        nationality_name=choice([None, "North", "South"]),
        notes=choice(NOTES),
        **_random_style(rng),
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[-1:] * 60
    return rng.sample(rows, len(rows))


def _generate_players(rng):
    keys = [
        (player_id, edition, update)
        for player_id in IDS
        for edition, fraction in ((19, 0.3), (21, 0.5), (22, 0.8), (23, 0.9), (24, 0.1))
        if rng.random() < fraction
        for update in rng.choice([[2], [2], [2], [2, 10], [-1, 3, 4]])
    ]
    keys += [
        (SKEWED_PLAYER_ID, edition, update)
        for edition in (23, 22)
        for update in range(20, 70)
    ]
    return _with_duplicates(rng, [_random_player_record(rng, *key) for key in keys])


def _generate_updates(rng):
    rows = []
    for update_id in range(-3, 300):
        other_ids = [rng.choice(IDS), rng.choice([None, 500, *IDS])]
        player_id = rng.choice([SKEWED_PLAYER_ID, *other_ids])
        key = (
            player_id,
            rng.choice([None, 22, *[23] * 8]),
            rng.choice([None, 2, *range(70)]),
        )
        received_at = START + timedelta(days=rng.randrange(-60, 60))
        rows.append(
            {
                "update_id": update_id,
                "received_at": received_at,
                **_random_player_record(rng, *key),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_requests(rng):
    rows = [
        {
            "request_id": request_id,
            "requested_at": START + timedelta(hours=rng.choice([-500_000, *range(60)])),
            "route": rng.choice(
                [*["/data", "/judge"] * 5, "/Judge", "/data ", "", None]
            ),
            "player_id": rng.choice([SKEWED_PLAYER_ID, None, 404, *rng.sample(IDS, 3)]),
        }
        for request_id in range(-2, 500)
    ]
    return _with_duplicates(rng, rows)


def _generate_estimates(rng):
    ids = [None, 404, *IDS]
    editions = [None, 21, 22, 22, 23, 23]
    keys = [(rng.choice(ids), rng.choice(editions)) for _ in range(500)]
    rows = [(*key, rng.choice(ESTIMATES)) for key in keys]
    rows += [
        (SKEWED_PLAYER_ID, edition, 1 + step / 16)
        for edition in (23, 22)
        for step in range(50)
    ]
    rows += [(None, 22, 1.0)] * 40 + [(3, 23, -math.inf), (3, 22, -math.inf)]
    columns = ("player_id", "fifa_version", "estimate")
    return _with_duplicates(rng, [dict(zip(columns, row, strict=True)) for row in rows])


def _generate_templates(rng):
    tags = ["CM"] * 5 + ["LW"] * 3 + ["GK", "RB", "CM, LW"]
    rows = [
        {"template_id": 40 - i, "position": t, **_random_style(rng)}
        for i, t in enumerate(tags)
    ]
    return [
        *rows,
        {**rows[0], "template_id": -1},
        {**rows[0], "template_id": 99, **style(rest=99)},
    ]


def _generate_file_lines(rng):
    columns = list(PLAYER_TYPES)
    headers = {
        "plain.csv": columns,
        "shuffled & odd%20name.csv": rng.sample(
            [*columns, "preferred_foot", "Overall"], 71
        ),
        "_short.csv": columns[:9] + ["a.b `c`", "line"],
        "keyless.csv": ["short_name", "overall"],
    }
    rows = make_file_lines("header only.csv", "player_id,never_filled")
    for (name, header), num_rows in zip(headers.items(), (150, 40, 30, 3), strict=True):
        lines = [
            _format_csv_line(_random_csv_fields(rng, header)) for _ in range(num_rows)
        ]
        lines += [*lines[:3], "", " ", _format_csv_line(header)]
        rows += make_file_lines(
            name, _format_csv_line(header), *rng.sample(lines, len(lines))
        )
    return rng.sample(rows, len(rows))


def _random_csv_fields(rng, header):
    record = _random_player_record(
        rng, rng.choice(IDS[:30] + IDS[-2:]), rng.choice([21, 22, 23]), 2
    )
    record["notes"] = rng.choice([None, None, 'say "a,b" ' * 2000])
    fields = [record.get(name, rng.choice(["Left", "Right"])) for name in header]
    fields = [
        rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.04 else field
        for field in fields
    ]
    return rng.choices([fields, fields[:5], [*fields, "surplus"]], weights=[10, 1, 1])[
        0
    ]


def _format_csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
