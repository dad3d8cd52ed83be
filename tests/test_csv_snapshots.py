"""All names and malformed lines in these tests are synthetic."""

import csv
import io
from itertools import product

import pytest

from chartledger.model import ARTISTS
from chartledger.queries.storage_steps import csv_scan
from tests.support import day, make_df, read_table, collect_sorted_rows

HEADER = ",name,listeners,playcount,rank,stats_date"
EDGE_CASE_CHARS = ['"', ",", "\\", " ", "a"]
ONE_LINE_NAMES = [
    "".join(chars)
    for length in (1, 2, 3, 4)
    for chars in product(EDGE_CASE_CHARS, repeat=length)
]
ONE_LINE_NAMES += ["007", "null", "#", "\t", "a\rb", "\0", "\U0001d11e", "﻿x", " "]


def make_rankings_df(spark, names, tag="Doom", stats_date=day(1)):
    return make_df(
        spark,
        ARTISTS.staging_schema,
        [(name, tag, 1, 2**40, rank, stats_date) for rank, name in enumerate(names)],
    )


def test_csv_scan_returns_all_non_empty_lines_after_header(spark, awkward_dir):
    expected = [
        (file["file_path"], line_number, line)
        for file in read_table(awkward_dir, "snapshot_files")
        for line_number, line in enumerate(
            file["content"].replace("\r\n", "\n").split("\n"), start=1
        )
        if line_number > 1 and line
    ]
    assert collect_sorted_rows(
        csv_scan(spark, awkward_dir).select("file_path", "line_number", "line")
    ) == collect_sorted_rows(expected)
