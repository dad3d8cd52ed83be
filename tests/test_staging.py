"""Staging tests. All response bodies, including the corrupted ones, are synthetic."""

import json
from random import Random

import pytest

from chartledger.errors import InvalidInputError
from chartledger.model import (
    ALBUMS,
    ARTISTS,
    CHART_METHOD,
    FEEDS,
    RESPONSE_SCHEMA,
    TRACKS,
)
from chartledger.operators.extraction import element_faults
from chartledger.plans.staging import (
    deduplicate_staging,
    stage_responses,
    validate_responses,
)
from chartledger.queries.extraction_steps import tolerant_scan
from chartledger.queries.merge_steps import rename_columns
from chartledger.sources.responses import parse_responses
from tests.support import (
    make_albums_body,
    make_artist_body,
    make_chart_body,
    day,
    make_df,
    make_response_rows,
    collect_sorted_rows,
    track,
    make_tracks_body,
    write_tables,
)

INFO, TOP_TRACKS, TOP_ALBUMS = (feed.method for feed in FEEDS)
STEM = "é" * 80

VALID_DAY_RESPONSES = [
    (CHART_METHOD, "doom+metal", make_chart_body("A & B", "007")),
    (CHART_METHOD, "folk", make_chart_body("A & B")),
    (INFO, "A++B", make_artist_body("A  B", "5", 3_000_000_000)),
    (INFO, "007", make_artist_body("007")),
    (
        TOP_TRACKS,
        "A++B",
        make_tracks_body(
            track(STEM + "x", rank="2"),
            track(STEM + "y", rank=1),
            track(STEM, rank="3"),
        ),
    ),
    (TOP_TRACKS, "007", make_tracks_body()),
    (TOP_ALBUMS, "007", make_albums_body({"name": STEM + "x", "playcount": 4})),
]


def responses(spark, response_specs):
    return make_df(spark, RESPONSE_SCHEMA, make_response_rows(response_specs))


def test_parse_responses_assigns_expected_status(spark):
    valid = make_tracks_body(track("a"))
    expected = {
        None: "no_body",
        **dict.fromkeys(
            [
                "",
                " ",
                "<html>",
                "null",
                '""',
                "7",
                f"[{valid}]",
                valid[:-1],
                valid + "x",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [valid + valid, f"{valid},{valid}", valid + "]}", valid.replace('"', "'")],
            "malformed",
        ),
        **dict.fromkeys(
            (
                valid.replace('"a"', token)
                for token in ["NaN", "a", r'"\q"', '"\t"', "01", '"a",']
            ),
            "malformed",
        ),
        **dict.fromkeys(
            [
                valid + ',{"end_of_body":1}',
                f'1],"documents":[{valid}',
                valid + '],"x":[1',
            ],
            "malformed",
        ),
        '{"error": 6, "message": "no such artist"}': "service_error",
        '{"toptracks": {"track": [7]}, "error": false}': "service_error",
        **dict.fromkeys(
            ["{}", '{"toptracks": []}', '{"toptracks": {"track": {"name": "a"}}}'],
            "wrong_shape",
        ),
        make_chart_body("a"): "wrong_shape",
        make_tracks_body(): "empty",
        **dict.fromkeys(
            [
                valid,
                f"\n{valid} ",
                make_tracks_body(None),
                '{"error": null, "artist": 1, ' + valid[1:],
            ],
            "ok",
        ),
    }
    parsed_df = parse_responses(
        responses(spark, [(TOP_TRACKS, "key", body) for body in expected])
    )
    assert dict(parsed_df.select("body", "status").collect()) == expected


def test_parse_responses_matches_strict_json_parser_on_fuzzed_bodies(spark):
    rng, bodies = Random(0), set()
    while len(bodies) < 5000:
        characters = list(
            make_tracks_body(
                track("a\n"),
                rng.choice([7, None, track("b", playcount=10)]),
                track("c"),
            )
        )
        for _ in range(rng.choice([1, 1, 2])):
            offset = rng.randrange(len(characters))
            characters[offset : offset + rng.randrange(3)] = rng.choices(
                '{}[]",:\\ \t0.-ex', k=rng.randrange(2)
            )
        bodies.add("".join(characters))

    def parse_track_names(body: str) -> list | str | None:
        try:
            document = json.loads(body, parse_constant=int)
        except ValueError:
            return "malformed"
        elements = document.get("toptracks", {}).get("track")
        return elements and [
            element.get("name") if isinstance(element, dict) else None
            for element in elements
        ]

    parsed_df = parse_responses(
        responses(spark, [(TOP_TRACKS, "key", body) for body in bodies])
    )
    for body, status, names in parsed_df.select(
        "body", "status", "items.name"
    ).collect():
        assert (status if status == "malformed" else names) == parse_track_names(
            body
        ), body


def test_valid_responses_are_staged_with_typed_values(spark, warehouse):
    stage_responses(
        warehouse, responses(spark, VALID_DAY_RESPONSES), [day(1)], strict=True
    )

    assert collect_sorted_rows(warehouse.staging(ARTISTS).read()) == [
        ("007", "Doom Metal", 1, 2, 2, day(1)),
        ("A  B", "Doom Metal", 5, 3_000_000_000, 1, day(1)),
        ("A  B", "Folk", 5, 3_000_000_000, 1, day(1)),
    ]
    assert collect_sorted_rows(warehouse.staging(TRACKS).read()) == [
        (STEM, 20, 10, 3, day(1), "A & B"),
        (STEM + "...", 20, 10, 1, day(1), "A & B"),
    ]
    assert collect_sorted_rows(warehouse.staging(ALBUMS).read()) == [
        (STEM + "x", 4, day(1), "007")
    ]


def test_invalid_input_is_quarantined_and_rerun_overwrites_partition(spark, warehouse):
    invalid_responses = [
        (CHART_METHOD, "folk", "<html>"),
        (CHART_METHOD, "pop", make_chart_body(None, "Silent")),
        (
            TOP_TRACKS,
            "007",
            make_tracks_body(7, track("kept"), track("lost", playcount=5.0)),
        ),
        ("artist.search", "007", "{}"),
    ]
    stage_responses(
        warehouse, responses(spark, VALID_DAY_RESPONSES + invalid_responses), [day(1)]
    )

    def read_quarantine(table_name, *columns):
        return collect_sorted_rows(
            warehouse.quarantine(table_name).read().select(*columns)
        )

    assert read_quarantine("responses", "status", "body") == [
        ("malformed", "<html>"),
        ("unknown_method", "{}"),
    ]
    assert read_quarantine("unanswered_chart_rows", "name", "rank") == [("Silent", 2)]
    assert read_quarantine("track_elements", "position", "raw_value") == [
        (1, None)
    ] * 4 + [(3, "5.0")]
    assert ("kept",) in collect_sorted_rows(
        warehouse.staging(TRACKS).read().select("name")
    )
    assert warehouse.chart().read().filter("tag = 'folk'").count() == 1

    stage_responses(warehouse, responses(spark, VALID_DAY_RESPONSES), [day(1)])
    assert warehouse.staging(TRACKS).read().count() == 2
    assert (
        read_quarantine("track_elements", "position")
        == read_quarantine("responses", "status")
        == []
    )


@pytest.mark.parametrize(
    "offender, message",
    [
        ((TOP_ALBUMS, "A++B", None), "'response_id': 8"),
        ((TOP_TRACKS, "007", make_tracks_body(track("a", rank="n/a"))), "n/a"),
        ((CHART_METHOD, "pop", make_chart_body("Silent")), "Silent"),
    ],
)
def test_strict_load_fails_before_writing(spark, warehouse, offender, message):
    with pytest.raises(InvalidInputError, match=message):
        stage_responses(
            warehouse,
            responses(spark, [*VALID_DAY_RESPONSES, offender]),
            [day(1)],
            strict=True,
        )
    assert not warehouse.chart().exists()


def test_validation_quarantines_invalid_response_or_raises_in_strict_mode(
    spark, warehouse
):
    responses_df = responses(
        spark, [*VALID_DAY_RESPONSES, (INFO, "x", '{"error": 29}')]
    )
    validate_responses(warehouse, responses_df, [day(1)])
    assert collect_sorted_rows(
        warehouse.quarantine("responses").read().select("response_id", "body")
    ) == [(8, '{"error": 29}')]
    with pytest.raises(InvalidInputError, match="'response_id': 8"):
        validate_responses(warehouse, responses_df, [day(1)], strict=True)


def test_deduplicate_staging_removes_duplicates_and_quarantines_nulls(spark, warehouse):
    expected_row = ("a", 9, 1, 1, day(1), "X")
    invalid_row = ("b", None, 1, 1, day(1), "X")
    raw_df = make_df(
        spark,
        TRACKS.staging_schema,
        [expected_row, expected_row, ("a", 8, 7, 1, day(1), "X"), invalid_row],
    )
    deduplicate_staging(warehouse, TRACKS, raw_df, [day(1)])
    assert collect_sorted_rows(warehouse.staging(TRACKS).read()) == [expected_row]
    assert collect_sorted_rows(warehouse.quarantine("track_nulls").read()) == [
        invalid_row
    ]


def test_element_faults_preserves_raw_numbers_and_rejects_double_encoded_objects(spark):
    tokens = ["1.50", "1e3", "12345678.5", "-0"]
    elements = [
        *(f'{{"name": "a", "playcount": {token}}}' for token in tokens),
        '{"name": "\\"", "playcount": 0}',
    ]
    elements.append(json.dumps(json.dumps({"name": "a", "playcount": 1})))
    body = f'{{"topalbums": {{"album": [{", ".join(elements)}]}}}}'
    errors_df = element_faults(
        ALBUMS, parse_responses(responses(spark, [(TOP_ALBUMS, "key", body)]))
    )
    expected = [
        (position, "playcount", token) for position, token in enumerate(tokens, start=1)
    ]
    expected += [(6, "name", None), (6, "playcount", None)]
    assert (
        collect_sorted_rows(errors_df.select("position", "field", "raw_value"))
        == expected
    )


def test_tolerant_scan_counts_response_as_usable_only_if_valid_for_staging(
    spark, tmp_path
):
    bodies = [
        make_artist_body("A"),
        make_artist_body(None),
        make_artist_body("A", listeners="n/a"),
        None,
    ]
    response_specs = [
        *((INFO, "A", body) for body in bodies),
        (TOP_TRACKS, "A", make_tracks_body()),
        (TOP_TRACKS, "A", "{}"),
    ]
    input_dir = write_tables(
        tmp_path, {"api_responses": make_response_rows(response_specs)}
    )
    assert collect_sorted_rows(tolerant_scan(spark, input_dir)) == [
        (day(1), INFO, 1, 3),
        (day(1), TOP_TRACKS, 1, 1),
    ]


def test_staging_columns_are_renamed_to_match_dimension_schema(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {ARTISTS.staging_table: [("A", "Doom", 5, 6, 7, day(1))]}
    )
    renamed_row = rename_columns(spark, input_dir).first().asDict()
    assert set(renamed_row) <= set(ARTISTS.dimension_schema.names)
    artist_fields = dict(artist_name="A", artist_tag="Doom")
    assert renamed_row == dict(
        **artist_fields, listeners=5, playcount=6, current_rank=7, effective_date=day(1)
    )
