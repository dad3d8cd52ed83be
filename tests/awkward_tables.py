"""Generators for small input tables that cover edge cases and malformed data.

All names, responses and deliberately corrupted files are synthetic. Values are sampled from small ranges so that
ties, duplicates and collisions are common.
"""

from __future__ import annotations

import csv
import io
import json
from random import Random

from chartledger.model import OPEN_END_DATE
from tests.support import (
    make_albums_body,
    make_artist_body,
    day,
    make_timestamp,
    track,
    make_tracks_body,
)

NAMES = [
    *[
        "Ash & Elm",
        "Ash  Elm",
        "ash & elm",
        "Ash & Elm ",
        " Lead",
        "007",
        "7",
        "c",
        "bc",
        "A+B",
        "100%",
        "~*",
    ],
    *["Café", "Café", "\U0001d11e Clef", "Ａ", "Жук", 'Say "Hi", Bo', "back\\", ""],
]
TAGS = ["doom", "dark+folk", "nu+WAVE", "post-rock", "éclair+pop", "a/b=c", "sludge"]
CATALOGUE_IDS = [*["", None] * 20, "m1", "m2"]
LONG_STEM = "\U0001d11e" * 5 + "x" * 75
TITLES = [
    *[
        "Intro",
        "intro  (Live)",
        "Intro - 2011",
        "INTRO [Demo]",
        " (Untitled)",
        "ab",
        "a",
        "(null)",
        "Été",
    ],
    *[LONG_STEM, LONG_STEM + "a", LONG_STEM + "b"],
]
STAGED_DAYS = [day(number) for number in (1, 2, 3, 5, 6, 7, 9, 18, 19, 21)]
STORED_DAYS = [day(number) for number in (-10, -9, -7, -6)]
LANDED_DAYS = [day(number) for number in (22, 23, 25)]
INVALID_NUMBERS = [
    "",
    "n/a",
    "-7",
    "+7",
    " 7",
    "7\n",
    "1,204",
    "1.5",
    1.5,
    5.0,
    -3,
    None,
    True,
    "9" * 19,
    "٣",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = Random(seed)
    tables = _generate_staging(rng) | _generate_dimensions(rng)
    tables |= {"api_responses": _responses(rng), "snapshot_files": _files(rng)}
    return tables | _facts(rng, tables) | _generate_corrections(rng, tables)


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.07 else value


def _sample_tags(name: str, seed: float) -> list[str]:
    rng = Random(f"{name}{seed}")
    return (
        TAGS
        if name == NAMES[0]
        else rng.sample(TAGS[rng.randrange(4) :][:4], rng.choice([1, 1, 2, 2, 3]))
    )


def _generate_staging(rng: Random) -> dict[str, list]:
    artists = []
    tracks = []
    albums = []
    seed = rng.random()

    def sample_count(run_index: int, base: int = 0):
        return _maybe_null(
            rng, base + 10 * run_index + rng.choice([0, 0, 0, 0, 1, -10, -11, 400])
        )

    for run_index, run_date in enumerate(STAGED_DAYS):
        for artist_index, name in enumerate(NAMES):
            for tag in (
                _sample_tags(name, seed)
                if run_index >= artist_index % 4 and artist_index % 9 != 8
                else []
            ):
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    counts = sample_count(run_index), sample_count(
                        run_index, artist_index % 2 * 3_000_000_000
                    )
                    rank = rng.choice([0, 1, 2, 3, 5, 30, 33])
                    artists.append(
                        (_maybe_null(rng, name), tag, *counts, rank, run_date)
                    )
            for title in TITLES[artist_index % 5 :][: 4 + artist_index % 4]:
                for _ in range(rng.choice([0, 1, 1, 3])):
                    tracks.append(
                        (
                            title,
                            sample_count(run_index),
                            sample_count(run_index),
                            rng.choice([1, 1, 2, 4, 11]),
                            run_date,
                            name,
                        )
                    )
                    if run_index != 3:
                        albums.append(
                            (
                                _maybe_null(rng, title),
                                sample_count(run_index),
                                run_date,
                                name,
                            )
                        )
    # Every row in this run contains a null, so all listed artists and tracks drop off the chart on that date.
    artists.append((None, "lonely", 1, 1, 1, day(8)))
    tracks.append(("Intro", None, 1, 1, day(8), NAMES[0]))
    for rows in (artists, tracks, albums):
        rows += rng.sample(rows, 30)
        rng.shuffle(rows)
    return {
        "staging_artists_daily": artists,
        "staging_tracks_daily": tracks,
        "staging_albums_daily": albums,
    }


def _generate_dimensions(rng: Random) -> dict[str, list]:
    def generate_versions(keys: list[dict], entity_id_col: str) -> list[dict]:
        rows = []
        for run_index, run_date in enumerate(STORED_DAYS):
            for key in keys:
                for _ in range(rng.choice([0, 1, 1, 1, 2])):
                    end_date = rng.choice(
                        [
                            *[[*STORED_DAYS, OPEN_END_DATE][run_index + 1]] * 5,
                            OPEN_END_DATE,
                            run_date,
                            STORED_DAYS[-1],
                        ]
                    )
                    count_cols = (
                        "listeners",
                        "new_listeners",
                        "playcount",
                        "new_plays",
                    )
                    row = key | {
                        name: _maybe_null(rng, rng.choice([0, 5, 5, 5]))
                        for name in count_cols
                    }
                    for name in key.keys() & {"artist_name", "album_name"}:
                        row[name] = _maybe_null(rng, key[name])
                    row[entity_id_col] += rng.choice([*[0] * 14, 1, 3])
                    row |= dict(
                        max_rank=rng.choice([1, 2, 2]),
                        current_rank=rng.choice([None, 2, 2, 2, 3]),
                    )
                    row |= dict(consecutive_times_in_top_50=run_index + 1)
                    row |= dict(
                        effective_date=run_date,
                        expiration_date=end_date,
                        is_active=rng.random() < 0.6,
                    )
                    rows.append(
                        row
                        | dict(
                            id=3 * len(rows) + 2,
                            last_known="Yes" if end_date == OPEN_END_DATE else "No",
                        )
                    )
        return rows

    artist_ids = {name: 3 * index for index, name in enumerate(NAMES[::2])}
    artist_keys = [
        dict(artist_id=artist_ids[name], artist_name=name, artist_tag=tag)
        for name in artist_ids
        for tag in rng.sample(TAGS, 3)
    ]
    tables = {"prior_dim_artists": generate_versions(artist_keys, "artist_id")}
    for kind in ("track", "album"):
        artist_titles = [
            (artist_id, title)
            for artist_id in [*artist_ids.values(), 1, 4, 999]
            for title in rng.sample(TITLES, 6)
        ]
        keys = [
            {f"{kind}_id": 3 * n, "artist_id": artist_id, f"{kind}_name": title}
            for n, (artist_id, title) in enumerate(artist_titles)
        ]
        tables[f"prior_dim_{kind}s"] = generate_versions(keys, f"{kind}_id")
    return tables


def _facts(rng: Random, tables: dict[str, list]) -> dict[str, list]:
    def generate_facts(version: dict) -> list[dict]:
        corruptions = [{}] * 6 + [
            dict(playcount=None),
            dict(rank=7),
            dict(artist_id=5),
            dict(stats_date=day(-8)),
        ]
        fact = version | dict(
            stats_date=version["effective_date"], rank=version["current_rank"] or 1
        )
        return [
            fact | rng.choice(corruptions) for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]

    return {
        f"prior_fact_{kind}s": [
            fact
            for version in tables[f"prior_dim_{kind}s"]
            for fact in generate_facts(version)
        ]
        for kind in ("track", "album")
    }


def _generate_corrections(rng: Random, tables: dict[str, list]) -> dict[str, list]:
    """Restate day 3 with deleted, updated and inserted rows, and backfill the missing albums for day 5."""

    def restate_rows(kind: str, count_index: int) -> list[tuple]:
        rows = [
            row
            for row in tables[f"staging_{kind}s_daily"]
            if day(3) in row and rng.random() < 0.7
        ]
        return [
            (
                *row[:count_index],
                rng.choice([row[count_index], 77]),
                *row[count_index + 1 :],
            )
            for row in rows
        ]

    return {
        "corrected_artists_daily": [
            *restate_rows("artist", 3),
            (NAMES[17], TAGS[0], 1, 1, 1, day(3)),
        ],
        "corrected_tracks_daily": [
            *restate_rows("track", 1),
            ("Found Late", 1, 1, 1, day(3), NAMES[0]),
        ],
        "corrected_albums_daily": [
            *restate_rows("album", 1),
            *((title, 9, day(5), NAMES[0]) for title in TITLES),
        ],
    }


def _responses(rng: Random) -> list[tuple]:
    rows = []

    def sample_number():
        return rng.choice(
            INVALID_NUMBERS
            if rng.random() < 0.1
            else [1, "1", "002", 3, "3", "3000000000"]
        )

    def inject_malformed(elements: list) -> list:
        malformed = [
            None,
            7,
            "text",
            [],
            {},
            {"name": "odd", "playcount": "1", "listeners": "1", "@attr": "1"},
        ]
        return [
            rng.choice(malformed) if rng.random() < 0.08 else element
            for element in elements
        ]

    def add_response(run_date, method: str, lookup_key: str, body: str) -> None:
        edge_case_bodies = [
            *[None, "", "<html>", "null", "[]", "{}", '{"error": 6}'],
            *[f"[{body}]", body[:-1], body[: len(body) // 2], body + body, body + "]"],
            *[body.replace('"name"', "'name'"), body.replace(":", ': NaN, "x":', 1)],
            *['{"error": null,' + body[1:], '{"error": "",' + body[1:], f" {body}\n"],
            '{"topartists": {"artist": {}}, "toptracks": {"track": ""}, "topalbums": 1, "artist": {"stats": []}}',
        ]
        body = rng.choice(edge_case_bodies) if rng.random() < 0.25 else body
        fetched_at = make_timestamp(
            rng.choice([0, 0, 1, 299, 300, 420, 421, 720, 86_400]), run_date
        )
        rows.append(
            (
                2 * len(rows) + 1,
                run_date,
                method,
                lookup_key,
                fetched_at,
                body,
                rng.choice([*[None] * 9, "timeout"]),
            )
        )

    for run_date in LANDED_DAYS:
        for tag in rng.choices(TAGS, k=12):
            names = rng.choices([*NAMES, 311, None], k=rng.choice([0, 5, 8, 8]))
            entries = [
                {"name": name, "url": "u", "mbid": rng.choice(CATALOGUE_IDS)}
                for name in names
            ]
            add_response(
                run_date,
                "tag.getTopArtists",
                tag,
                json.dumps({"topartists": {"artist": inject_malformed(entries)}}),
            )
        for name in rng.choices(NAMES, k=45):
            lookup_key = name.replace("&", "").replace(" ", "+")
            response_name = rng.choice([*[name] * 8, name.upper(), None])
            titles = [
                _maybe_null(rng, title)
                for title in rng.choices(TITLES, k=rng.randrange(8))
            ]
            add_response(
                run_date,
                "artist.getinfo",
                lookup_key,
                make_artist_body(response_name, sample_number(), sample_number()),
            )
            tracks = [
                track(title, sample_number(), sample_number(), sample_number())
                for title in titles
            ]
            add_response(
                run_date,
                "artist.gettoptracks",
                lookup_key,
                make_tracks_body(*inject_malformed(tracks)),
            )
            albums = [
                {"name": title, "playcount": sample_number()}
                for title in titles
                if run_date != LANDED_DAYS[1]
            ]
            add_response(
                run_date,
                "artist.gettopalbums",
                lookup_key,
                make_albums_body(*inject_malformed(albums)),
            )
        add_response(run_date, "artist.getInfo", "c", make_artist_body("c"))
    return rows


def _files(rng: Random) -> list[tuple]:
    edge_case_lines = [
        *[
            "",
            "9,Cut",
            '9,"Open,1,2,3,2025-02-10',
            "9,,1,2,3,2025-02-10",
            "9,Seven,1,2,3,2025-02-10,",
        ],
        *[
            "9,N,1,x,3,2025-02-10",
            "9,D,1,2,3,2025-02-30",
            "9,D,1,2,3,2025-2-3",
            "9,S, 1,2,3,2025-02-10",
        ],
        '"","Quoted","1","2","3","2025-02-10"',
    ]
    rows = []
    for tag in TAGS:
        for run_date in rng.sample(STORED_DAYS, 3):
            line_ending = rng.choice(["\n", "\r\n"])
            buffer = io.StringIO()
            writer = csv.writer(buffer, lineterminator=line_ending)
            writer.writerow(
                ["", "name", "listeners", "playcount", "rank", "stats_date"]
            )
            for index in range(rng.choice([0, 8, 8, 8])):
                writer.writerow(
                    [index, rng.choice(NAMES), *map(rng.randrange, (2, 2, 6)), run_date]
                )
                if rng.random() < 0.3:
                    buffer.write(rng.choice(edge_case_lines) + line_ending)
            csv_text = buffer.getvalue()
            content = rng.choice(
                [csv_text, csv_text, csv_text.rstrip(), csv_text[:-6], ""]
            )
            rows.append((f"{tag}/{run_date}.csv", tag, run_date, content))
    return rows
