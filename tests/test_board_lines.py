"""Raw board lines: quoting, over-long and short lines, blank lines, and the written outputs."""

from __future__ import annotations

from draftlens.sources.board_lines import ingest_board_files, parse_board_lines

# Made-up board lines for the test (names and numbers are invented).
LINES = [
    ("board_x_2019_overall.csv", 1, '"Rank","Player","Team","Bye","POS","ESPN","Sleeper","NFL","RTSports","FFC","Fantrax","AVG"'),
    ("board_x_2019_overall.csv", 2, '"1","Ann Lee","ABC","7 ","WR1","1","2","","3","4","5","3.0"'),
    ("board_x_2019_overall.csv", 3, '"2","Bo","","Ray","ABC","9","RB1","1","2","3","4","5","6"'),
    ("board_x_2019_overall.csv", 4, '"3","Cy, Jr.","DEF","8","QB1"'),
    ("board_x_2019_overall.csv", 5, '""'),
    ("board_y_2021_overall.csv", 1, "Rank,Player,Team,Bye,POS,CBS,Sleeper,RTSports,Fantrax,AVG"),
    ("board_y_2021_overall.csv", 2, "x1,Dee Fox,GHI,,TE1,1,2,3,4,-"),
]


def test_parse(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    board, quarantine, counts = parse_board_lines(df)
    rows = {(r.file_name, r.line_no): r for r in board.collect()}
    assert set(rows) == {("board_x_2019_overall.csv", 2), ("board_x_2019_overall.csv", 4),
                         ("board_y_2021_overall.csv", 2)}
    a = rows[("board_x_2019_overall.csv", 2)]
    assert (a.year, a.rank, a.bye, a.nfl, a.avg, a.cbs) == (2019, 1, "7 ", None, 3.0, None)
    c = rows[("board_x_2019_overall.csv", 4)]
    assert c.player == "Cy, Jr." and c.espn is None and c.avg is None
    d = rows[("board_y_2021_overall.csv", 2)]
    assert d.rank is None and d.bye is None and d.cbs == 1.0 and d.avg is None and d.espn is None
    assert [r.line_no for r in quarantine.collect()] == [3]
    per_file = {r.file_name: (r.kept, r.dropped_over_long, r.dropped_empty) for r in counts.collect()}
    assert per_file["board_x_2019_overall.csv"] == (2, 1, 1)


def test_written_partitioned_by_year(spark, tmp_out):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    paths = ingest_board_files(df, tmp_out)
    back = spark.read.parquet(paths["board"])
    assert sorted(r.year for r in back.select("year").distinct().collect()) == [2019, 2021]


def test_written_results_hold_odd_lines_too(spark, tmp_out):
    # Made-up lines for the test: repeated lines and headers, null texts, file names and numbers, a file without a header.
    odd = LINES + LINES[:3] + [("board_x_2019_overall.csv", 9, None), (None, 1, "Rank,Player"), (None, 2, "1,Al"), ("board_x_2019_overall.csv", None, "1,Al"), ("c.csv", 2, "1,Al"), ("", 1, "")]
    lines = spark.createDataFrame(odd, "file_name string, line_no int, line string")
    paths = ingest_board_files(lines, tmp_out)
    for path, expected in zip((paths["board"], paths["quarantine"], paths["counts"]), parse_board_lines(lines)):
        assert sorted(map(repr, spark.read.parquet(path).select(expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_lines_are_split_once_for_all_results(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    made = []
    results = parse_board_lines(lines, made)
    assert len(made) == 1 and all(made[0] in file for result in results for file in result.inputFiles())
    assert all(result.inputFiles() for result in results)


def test_empty_first_field_keeps_its_place_and_nan_is_null(spark):
    # Made-up lines for the test: the first field of the second line is empty.
    header = "Rank,Player,Team,Bye,POS,ESPN,AVG"
    lines = spark.createDataFrame([("board_2020.csv", 1, header), ("board_2020.csv", 2, ",Dee Fox,GHI,7,WR1,NaN,3.5")],
                                  "file_name string, line_no int, line string")
    row = parse_board_lines(lines)[0].first()
    assert (row["rank"], row["player"], row["team"], row["espn"], row["avg"]) == (None, "Dee Fox", "GHI", None, 3.5)
