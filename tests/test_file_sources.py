"""Yearly draft-board CSV files: layouts, encodings and the year from the file name."""

from __future__ import annotations

import os

from draftlens.jobs import load_board_folder
from draftlens.sources.board_lines import parse_board_lines
from draftlens.sources.files import read_lines


def test_board_files_of_both_layouts(spark, tmp_out):
    # Made-up board files for the test; the folder's name holds years that must not count.
    folder = os.path.join(tmp_out, "boards 2015-2024")
    os.mkdir(folder)
    with open(os.path.join(folder, "board_2017.csv"), "wb") as fh:
        fh.write("Rank,Player,ESPN,AVG\n1,Ann Lée,2,1.5\n2,Bo Ray\n3,Di Fox,1,2,3,4\n".encode("latin-1"))
    with open(os.path.join(folder, "board_2019.csv"), "w", encoding="utf-8") as fh:
        fh.write("Rank,Player,CBS,AVG\n1,Cý Dee,3,2.5\n")
    board, quarantine, _ = parse_board_lines(read_lines(spark, folder))
    assert sorted((r.year, r.line_no, r.player, r.espn, r.cbs, r.avg) for r in board.collect()) == [
        (2017, 2, "Ann Lée", 2.0, None, 1.5), (2017, 3, "Bo Ray", None, None, None), (2019, 2, "Cý Dee", None, 3.0, 2.5)]
    assert [r.line for r in quarantine.collect()] == ["3,Di Fox,1,2,3,4"]


def test_encoding_is_decided_for_whole_files(spark, tmp_out):
    # Made-up board files for the test: in the first, the bytes of "Ã©" alone are also valid UTF-8 for "é".
    head = "Rank,Player,CBS,AVG\n"
    with open(os.path.join(tmp_out, "a_2019.csv"), "wb") as fh:
        fh.write((head + "1,Ann Lée,3,2.5\n2,Bo Ã©,4,NaN\n3,Long,4,5,6\n").encode("latin-1"))
    with open(os.path.join(tmp_out, "b_2020.csv"), "wb") as fh:
        fh.write((head + "1,Bo é,4,5\n").encode())
    found = load_board_folder(spark, tmp_out).collect()
    assert sorted((r.file_name, r.encoding, r.year, r.player, r.avg) for r in found) == [
        ("a_2019.csv", "latin-1", 2019, "Ann Lée", 2.5), ("a_2019.csv", "latin-1", 2019, "Bo Ã©", None), ("b_2020.csv", "utf-8", 2020, "Bo é", 5.0)]


def test_files_of_one_name_keep_their_own_headers(spark, tmp_out):
    # Made-up board files for the test: two leagues name their boards alike.
    for league, text in {"home": "Rank,Player,CBS,AVG\n1,Ann Lee,3,2.5\n", "work": "Rank,Player,AVG\n1,Bo Ray,4\n2,Di Fox,5,6\n"}.items():
        os.mkdir(os.path.join(tmp_out, league))
        with open(os.path.join(tmp_out, league, "board_2020.csv"), "w") as fh:
            fh.write(text)
    board, quarantine, counts = parse_board_lines(read_lines(spark, [os.path.join(tmp_out, league) for league in ("home", "work")]))
    assert sorted((r.player, r.cbs, r.avg) for r in board.collect()) == [("Ann Lee", 3.0, 2.5), ("Bo Ray", None, 4.0)]
    assert [(r.file_path.split("/")[-2], r.line) for r in quarantine.collect()] == [("work", "2,Di Fox,5,6")]
    assert sorted((r.file_path.split("/")[-2], r.kept, r.dropped_over_long) for r in counts.collect()) == [("home", 1, 0), ("work", 1, 1)]


def test_headers_and_data_share_the_shuffled_lines(spark, tmp_out):
    # A made-up board file for the test.
    with open(os.path.join(tmp_out, "board_2020.csv"), "w") as fh:
        fh.write("Rank,Player,AVG\n1,Ann Lee,2.5\n")
    board = parse_board_lines(read_lines(spark, tmp_out))[0]
    plan = board._jdf.queryExecution().executedPlan()
    assert len(plan.executeCollect()) == 1
    final = plan.toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan text") == 2  # the lines, and the encodings of the files
