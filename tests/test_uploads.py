"""The upload format. All files here, the broken ones included, are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.rough_tables import EDGE_CASE_FILES
from tests.support import assert_same_rows, get_executed_plan
from yescast.runtime import create_local_df
from yescast.sources import uploads
from yescast.sources.tables import load_table


def parse_files(spark, *files):
    return uploads.parse_csv(
        create_local_df(spark, enumerate(files), "upload_id bigint, file_bytes binary")
    )


def test_parser_matches_reference_state_machine_on_random_files(spark):
    rng = random.Random(1)
    prefixes = [
        b"",
        b"channel_id\n",
        b"a,channel_id,b,c\n",
        b'\xef\xbb\xbf"channel_id"=x=y\r',
        b"\xef\xbb\xbf" * 2,
    ]
    tokens = [
        b'"',
        b'"',
        b'""',
        b",",
        b"=",
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b" ",
        b"\t",
        b"a",
        b"b",
        b"\\",
        b"\x00",
    ]
    tokens += [text.encode() for text in ("é", " ", "\x85", "﻿", "\U0001f3ae")]
    files = [
        rng.choice(prefixes) + b"".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(6000)
    ]
    files += [
        None,
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
        b"channel_id\n\xe2\x82",
        b"\xef\xbb",
        *EDGE_CASE_FILES,
    ]

    verdicts = set()
    for row in parse_files(spark, *files).collect():
        table = None if row.records is None else [row.header, *row.records]
        assert (row.verdict, table) == brute_force.parse_upload(
            files[row.upload_id]
        ), files[row.upload_id]
        verdicts.add(row.verdict)
    assert len(verdicts) == 7


@pytest.mark.parametrize("closing", ['"', ""])
def test_long_fields_and_records_are_not_truncated(spark, closing):
    wide_row = ",".join(['"x"'] * 20_000)
    content = f'channel_id,{wide_row}\n{wide_row}\n"' + 'a""\n,' * 100_000 + closing
    row = parse_files(spark, content.encode()).first()
    assert row.verdict == ("ok" if closing else "open_quote")
    assert row.records == ([["x"] * 20_000, ['a"\n,' * 100_000]] if closing else None)


def test_fields_resolve_to_first_matching_header(spark):
    parsed_df = parse_files(
        spark, b'note=channel_id=note\n"a=b",007,second\n,\nshort', b"channel_id\nNA"
    )
    assert_same_rows(
        uploads.explode_records(parsed_df, "channel_id", "note"),
        [(0, "007", "a,b"), (0, None, None), (0, None, "short"), (1, "NA", None)],
    )


def test_filtering_on_verdict_does_not_parse_twice(spark, tiny_dir):
    valid_df = uploads.parse_csv(load_table(spark, tiny_dir, "list_uploads")).filter(
        "verdict = 'ok'"
    )
    plan = get_executed_plan(valid_df.select(F.explode("records")))
    assert "DataFilters: []" in plan and "Exchange" not in plan and "Python" not in plan


def test_reads_raw_files_as_uploads_with_distinct_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"channel_id\n1")
    (tmp_path / "b.csv").write_bytes(b"channel_id\n1")
    rows = uploads.read_upload_files(spark, str(tmp_path)).collect()
    assert {(row.file_name, bytes(row.file_bytes)) for row in rows} == {
        (f"{n}.csv", b"channel_id\n1") for n in "ab"
    }
    assert len({row.upload_id for row in rows}) == 2
