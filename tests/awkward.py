"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the malformed JSON and CSV.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from tests.support import crew_json, names_json

START_TIME = datetime(2025, 3, 1, 23, 0, tzinfo=UTC)

STOP_WORDS = [
    *((word, "short") for word in ("the", "A", "of", "don't", "${x}\\")),
    *((word, "long") for word in ("the", "OF", "and", "jr")),
    ("harbor", "other"),
]

_WORDS = [
    "the",
    "The",
    "of",
    "a",
    "don't",
    "harbor",
    "harbor.",
    "café",
    "cafe\u0301",
    "x",
    "42",
]
_WORDS += ["Маяк", "あかり", "🎬", "a_b", "jean-luc"] + [f"word{n}" for n in range(60)]
_SEPARATORS = [" "] * 12 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\x0b",
    "\x85",
    "\xa0",
    "\u2003",
    ", ",
]
_PEOPLE = [
    "Ada Stone",
    "ADA STONE",
    "Adas Tone",
    "Jean-Luc O'Neil Jr.",
    "Di Ray",
    "",
    " ",
]
_PEOPLE += ["Tab\tPark", "Zoë | Lund"] + [f"Person {n}" for n in range(40)]
_GENRES = ["Drama"] * 4 + [" drama ", "Science Fiction", "Crime", "Comedy", ""]
_KEYWORDS = ["harbor", "Cold Case", "cold case", "the", ""] + [
    f"key {n}" for n in range(25)
]
_EDGE_CASE_PLOTS = [
    None,
    "",
    "   ",
    " \t",
    "the of",
    "x",
    "only-here unique",
    " lead and trail ",
]
_EDGE_CASE_JSON = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    '{"name": "Bare", "job": "Director"}',
    '[{"name": "Cut", "job": "Director"}, {"na',
    '[{"name": "Cut", "job": "Director"}',
    '[{"name": "Trailing", "job": "Director"}] x',
    "[{'name': 'Quoted', 'job': 'Director'}]",
    '[7, null, "text", {"name": "After Junk", "job": "Director"}]',
    '[{"Name": "Upper"}, {"name": null, "job": "Director"}, {"name": "Zo\\u00eb"}]',
    '[{"name": "No Job"}]',
]
_PAYLOADS = [
    None,
    "<html>",
    '{"poster_path": null, "series": {"poster_path": "nested.jpg"}}',
    '{"poster_path": ""}',
    '{"poster_path": 12}',
    '{"poster_path": "cut.jpg", "id": ',
    '[{"poster_path": "listed.jpg"}]',
    '{"poster_path": "trailing.jpg"} x',
]


def _random_film_details(rng: random.Random, title: str | None) -> list:
    word_indices = range(rng.randint(1, 14))
    plot = "".join(rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in word_indices)
    return [
        title,
        plot,
        names_json(*rng.choices(_GENRES, k=rng.randint(0, 4))),
        names_json(*rng.choices(_KEYWORDS, k=rng.randint(0, 5))),
        rng.choice(["en", None]),
        rng.choice([date(1999, 12, 31), None]),
        rng.choice([6.5, float("nan"), None]),
    ]


def _random_credits(rng: random.Random) -> list[str]:
    jobs = ["Director", "Director", "director", "Art Director"]
    crew = [
        (rng.choice(_PEOPLE[:20]), rng.choice(jobs)) for _ in range(rng.randint(0, 4))
    ]
    return [names_json(*rng.choices(_PEOPLE, k=rng.randint(0, 6))), crew_json(*crew)]


def _random_changes(rng: random.Random, ids: list[int], titles: list) -> list[list]:
    changes = []
    for change_id in range(30):
        op = rng.choice(["upsert"] * 5 + ["delete", "delete", "ping", "UPSERT"])
        details = (
            _random_film_details(rng, rng.choice(titles[-12:]))
            if op != "delete"
            else []
        )
        film_id = rng.choice([*ids[-6:], *range(600, 606)])
        changed_at = START_TIME + timedelta(hours=rng.randint(0, 3))
        changes.append([change_id, film_id, op, changed_at, *details])
    return changes


def _random_fetches(rng: random.Random, ids: list[int]) -> list[tuple]:
    return [
        (
            fetch_id,
            rng.choice([*ids[:40], 999]),
            START_TIME + timedelta(hours=rng.randint(0, 2)),
            rng.choice([*_PAYLOADS, *[f'{{"poster_path": "/{fetch_id}.jpg"}}'] * 6]),
        )
        for fetch_id in range(120)
    ]


def _random_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    vectors += [
        vectors[0],
        [2 * x for x in vectors[0]],
        [0.0] * 64,
        [1.0] * 63,
        [],
        None,
    ]
    vectors += [
        [invalid, *[1.0] * 63] for invalid in (None, float("nan"), float("-inf"))
    ]
    return list(enumerate(vectors, start=-2))


def _edge_case_movie_records(movies: list[list]) -> list[str]:
    return [
        f"{movies[-2][0]},Same id as another film,plot,[],[],en,,",
        ',No id,"NA",[],[],#N/A,None,nan',
        '"701",Quoted id,"back\\slash ""quoted""\r\nline",[],[], en ,2020-02-29,-.5',
        " 702,Padded id,p,[],[],en,,",
        "9223372036854775808,Huge id,p,[],[],en,,",
        "703,Bad date,p,[],[],en,2021-02-29,",
        "704,Short date,p,[],[],en,2021-2-3,",
        "705,Bad number,p,[],[],en,,Infinity",
        "706,Too few,p,[],[],en,",
        "707,Too many,p,[],[],en,,,",
        "708,Far too many,p,[],[],en,,,a,b",
    ]


def _build_csv_records(
    header: list[str], rows: list[list], edge_cases: list[str]
) -> list[tuple]:
    def to_csv(row: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    records = [*map(to_csv, [header, *rows[:30], header, *rows[29:]]), *edge_cases]
    return [
        (index, f"file-{index // 31}.csv", record)
        for index, record in enumerate(records)
    ]


def _with_duplicates(rng: random.Random, rows: list) -> list[tuple]:
    all_rows = [*rows, *rng.choices(rows, k=len(rows) // 8)]
    rng.shuffle(all_rows)
    return list(map(tuple, all_rows))
