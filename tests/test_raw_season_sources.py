"""Raw season sheets and college records against a plain reading of the same rows, and on small made-up ones."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict

import pytest

from draftlens import jobs
from draftlens.sources.college_records import FIELDS, ingest_college_records, parse_college_records
from draftlens.sources.season_sheets import NUMBER_COLUMNS, PPR_NAMES, TEXT_NAMES, parse_season_sheets
from draftlens.sources.tables import read_table


def _number(value):
    try:
        number = float(value)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(number) else number


def _year(name):
    found = re.search(r"(19|20)\d\d", name)
    return int(found[0]) if found else None


def _sheet_rows(rows):
    """The table of all sheets, read row by row."""
    sheets = defaultdict(list)
    for name, row, cells in rows:
        sheets[name].append((row, cells))
    for name, lines in sheets.items():
        lines.sort()
        if not 2014 <= (_year(name) or 0) <= 2024:
            continue
        two = len(lines) > 1 and any(c and c.strip().lower() == "player" for c in lines[1][1])
        heads = [cells for _, cells in lines[:1 + two]]
        names = []
        for k in range(max(map(len, heads))):
            parts = [(h[k] or "").strip() for h in heads if k < len(h)]
            names.append("_".join(p for p in parts if p and not p.startswith("Unnamed")))

        def place(wanted):
            for have in (names, [n.lower() for n in names]):
                for w in wanted if have is names else [w.lower() for w in wanted]:
                    if w in have:
                        return have.index(w)
            return None

        places = {c: place(w) for c, w in TEXT_NAMES.items()} | {c: place(PPR_NAMES if c == "ppr" else [c]) for c in NUMBER_COLUMNS}
        if places["player"] is None:
            places["player"] = next((k for k, n in enumerate(names) if n), None)
        for row, cells in lines[1 + two:]:
            value = {c: cells[k] if k is not None and k < len(cells) else None for c, k in places.items()}
            yield (name, row, _year(name), 1 + two, *[value[c] for c in TEXT_NAMES], *[_number(value[c]) for c in NUMBER_COLUMNS])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_season_sheets(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = sorted(map(tuple, jobs.season_sheet_ingest(spark, data_dir).collect()), key=repr)
    want = sorted(_sheet_rows(read_table(spark, data_dir, "season_sheets").collect()), key=repr)
    assert found == want and len(found) > 100


def test_small_sheets(spark):
    rows = [("a_2019.xlsx", 1, ["", None, "Unnamed: 2", "Fantasy", "passing", "Passing"]), ("a_2019.xlsx", 2, [" PLAYER ", "tm", "Team", "PPR", "YDS", "Yds"]),
            ("a_2019.xlsx", 3, [" Ann* ", "ABC", "DEF", "x", "7", "8"]), ("a_2019.xlsx", 4, ["Bo"]),
            ("b_2020.xlsx", 1, ["Unnamed: 0", "Who"]), ("b_2020.xlsx", 2, ["0", "Cy"]), ("c_2013.xlsx", 1, ["Player"]), ("c_2013.xlsx", 2, ["Di"]), ("d.xlsx", 1, [])]
    table, skipped = parse_season_sheets(spark.createDataFrame(rows, "file_name string, row_no int, cells array<string>"))
    assert sorted((r.file_name, r.header_rows, r.player, r.team or "", r.ppr, r.passing_yds) for r in table.collect()) == [
        ("a_2019.xlsx", 2, " Ann* ", "DEF", None, 7.0), ("a_2019.xlsx", 2, "Bo", "", None, None), ("b_2020.xlsx", 1, "Cy", "", None, None)]
    assert sorted((r.file_name, r.year, r.n_rows) for r in skipped.collect()) == [("c_2013.xlsx", 2013, 2), ("d.xlsx", None, 1)]
    assert parse_season_sheets(spark.createDataFrame([], "file_name string, row_no int, cells array<string>"))[0].count() == 0


def _record_rows(rows):
    """The table of all college records, read record by record."""
    files = defaultdict(list)
    for name, line, record in rows:
        try:
            record = json.loads(record)
        except ValueError:
            continue
        if isinstance(record, dict):
            files[name].append((line, record))
    for name, records in files.items():
        has = {key for _, record in records for key in record}
        source = {c: next((f for f in names if f in has), None) for c, names in FIELDS.items()}
        for line, record in records:
            value = {c: record.get(f) for c, f in source.items()}
            if source["position"] and value["position"] not in ("QB", "RB", "WR", "TE"):
                continue
            season = _number(value["season"]) if source["season"] else _year(name)
            whole = lambda x: None if x is None else int(x)
            yield (name, line, whole(season), whole(_number(value["player_id"])),
                   *[value[c] for c in ("player", "team", "conference", "position", "category", "stat_type")], _number(value["stat"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_college_records(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = sorted(map(tuple, jobs.college_record_ingest(spark, data_dir).collect()), key=repr)
    want = sorted(_record_rows(read_table(spark, data_dir, "college_records").collect()), key=repr)
    assert found == want and len(found) > 100


def test_records_with_other_fields_stack(spark, tmp_out):
    # Made-up records for the test.
    rows = [("r_2012.json", 1, '{"athlete_id":"7","name":"Ann Lee","stat":81,"statType":"YDS","jersey":4}'), ("r_2012.json", 2, '{"athlete_id":"7","na'),
            ("r_2012.json", 3, "[1]"), ("r_2012.json", 4, None), ("r_2012.json", 5, "{}"),
            ("r_2020.json", 1, '{"id":8,"player":"Bo","position":"QB","stat":"--","classYear":null}'), ("r_2020.json", 2, '{"id":9,"player":"Cy","position":null}'),
            ("r_2021.json", 1, '{"season":2019.0,"player_id":null,"id":3,"player":"Di","stat":"NaN"}')]
    records = spark.createDataFrame(rows, "file_name string, line_no int, record string")
    paths = ingest_college_records(records, tmp_out)
    table = spark.read.parquet(paths["records"])
    assert sorted((r.file_name, r.line_no, r.season, r.player_id, r.player or "", r.stat, r.jersey) for r in table.collect()) == [
        ("r_2012.json", 1, 2012, 7, "Ann Lee", 81.0, "4"), ("r_2012.json", 5, 2012, None, "", None, None),
        ("r_2020.json", 1, 2020, 8, "Bo", None, None), ("r_2021.json", 1, 2019, None, "Di", None, None)]
    assert "classYear" in table.columns
    assert sorted((r.line_no, r.record or "") for r in spark.read.parquet(paths["broken"]).collect()) == [(2, rows[1][2]), (3, "[1]"), (4, "")]
    assert parse_college_records(records.limit(0))[0].count() == 0
