"""Text files become the same tables as Parquet input, however they are cut."""

from __future__ import annotations

import pytest
from placeflow.plans.text_tables import land_text_files
from placeflow.sources.text_files import read_text_files

# Made up for the test: characters that other readers take for line ends or drop.
ODD_LINES = ["﻿first", "a\rb\r", "", "\t x \t", "u v\x85w\x0b\x0c", "é漢字", "same", "same", "", "last\r"]


@pytest.mark.parametrize("files", [1, 3, 10])
def test_lines_keep_order_and_characters(spark, tmp_path, files):
    lines = ODD_LINES * 30
    cuts = [len(lines) * i // files for i in range(files + 1)]
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        text = "".join(f"{line}\n" for line in lines[low:high])
        (tmp_path / f"part {i:02d}!.txt").write_bytes(text.encode())
    got = read_text_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [(r.line_id, r.line) for r in got] == list(enumerate(lines, 1))


def test_large_files_are_numbered_across_blocks(spark, tmp_path):
    for name in "ba":
        (tmp_path / name).write_text("".join(f"{name}{i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = read_text_files(spark, str(tmp_path)).orderBy("line_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in got] == [f"{n}{i}" for n in "ab" for i in range(20_000)]
    assert [r.line_id for r in got] == list(range(1, 40_001))


def test_an_empty_folder_and_an_open_last_line(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "a").write_text("")
    assert read_text_files(spark, str(tmp_path / "empty")).count() == 0
    (tmp_path / "a").write_bytes("﻿x\ny".encode())
    assert [tuple(r) for r in read_text_files(spark, str(tmp_path / "a")).collect()] == [(1, "﻿x"), (2, "y")]
