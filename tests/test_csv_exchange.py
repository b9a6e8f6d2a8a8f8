"""Tests for CSV import, export and round trips."""

import pyarrow.csv
import pytest

from formcast.jobs import ingest
from formcast.plans.facts_sql import MATCH_FACTS_SQL
from formcast.sources.csv_exchange import read_csv, read_csv_by_name, write_csv
from formcast.sources.schemas import PLAYERS, TEAMS
from formcast.sources.store import StoredTable
from formcast.sources.tables import SchemaMismatchError
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import season_time, make_export_table

# Synthetic values that exercise quoting, escaping, null handling and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    ' "a" ',
    "a,b",
    "\\",
    '\\"',
    "\\N",
    "null",
    "a\r\nb",
    "\r",
    "\n",
    "\0",
    "#",
    "é漢😀",
]


def test_round_trip_preserves_all_values(spark, tmp_path):
    rows = [
        {
            "player_id": n,
            "first_name": text,
            "news": text,
            "selected_by_percent": text,
            "news_added": season_time(n / 7),
        }
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long, " * 50_000])
    ]
    players = make_export_table(PLAYERS, [*rows, rows[3], {"player_id": -(2**63)}])
    write_csv(spark.createDataFrame(players), str(tmp_path), PLAYERS)
    assert_same_rows(read_csv(spark, str(tmp_path), PLAYERS), players)


def test_round_trip_of_empty_table(spark, tmp_path):
    write_csv(spark.createDataFrame(make_export_table(TEAMS, [])), str(tmp_path), TEAMS)
    assert read_csv(spark, str(tmp_path), TEAMS).isEmpty()


def test_reads_single_file_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "teams.csv").write_bytes(
        ",".join(TEAMS.columns).encode() + b'\r\n1,2,3,"A, B",,4\r\n'
    )
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path), TEAMS, "\r\n"), *TEAMS.columns
    ) == [(1, 2, 3, "A, B", None, 4)]


def test_wrong_header_raises_schema_mismatch(spark, tmp_path):
    (tmp_path / "teams.csv").write_text(
        "league_id,team_code,team_id,team_name,team_name_short,strength\n1,2,3,a,b,4\n"
    )
    with pytest.raises(SchemaMismatchError, match="header"):
        read_csv(spark, str(tmp_path), TEAMS)


def test_resolves_columns_by_name_and_quarantines_malformed_lines(spark, tmp_path):
    header = 'strength,"odd `name`.x",team_name,id,team_name_short,team_code,code'
    valid_lines = ['4,x,"A,\nB",2,"",3,', ',"",C,5,,6,junk']
    malformed_lines = ["four,x,A,2,a,3,", "4,x,A,2,a,3", "4,x,A,2,a,3,,more"]
    (tmp_path / "teams.csv").write_bytes(
        "\r\n".join(
            [header, valid_lines[0], *malformed_lines, valid_lines[1], ""]
        ).encode()
    )
    defaults = {"league_id": 8, "strength": 1}
    aliases = {"team_id": "id", "team_code": "code"}
    valid_df, corrupt_df = read_csv_by_name(
        spark, str(tmp_path), TEAMS, defaults, aliases
    )
    assert to_sorted_tuples(valid_df, *valid_df.columns) == [
        (8, 2, 3, "A,\nB", "", 4),
        (8, 5, 6, "C", None, None),
    ]
    assert [
        line.strip()
        for (line,) in to_sorted_tuples(corrupt_df.filter("table = 'teams'"), "line")
    ] == sorted(malformed_lines)
    with pytest.raises(SchemaMismatchError, match="lacks .'league_id'"):
        read_csv_by_name(spark, str(tmp_path), TEAMS)


def test_initial_load_from_single_league_files_with_extra_and_reordered_columns(
    spark, small_dir, tmp_path
):
    for table in ingest.FACT_SOURCES:
        arrow_table = run_sql(
            f"SELECT * EXCLUDE (league_id), 'x' AS unused FROM {table.name} WHERE league_id = 2",
            small_dir,
        )
        pyarrow.csv.write_csv(
            arrow_table.select(arrow_table.column_names[::-1]),
            tmp_path / f"{table.name}.csv",
        )
    with open(tmp_path / "fixtures.csv", "a") as fixtures_file:
        fixtures_file.write("cut off\n")
    facts_df = ingest.load_csv(
        spark, str(tmp_path), str(tmp_path / "data"), league_id=2
    )
    assert_same_rows(
        facts_df, run_sql(f"FROM ({MATCH_FACTS_SQL}) WHERE league_id = 2", small_dir)
    )
    assert to_sorted_tuples(
        StoredTable(spark, str(tmp_path / "data"), ingest.CORRUPT_LINES).read(), "table"
    ) == [("fixtures",)]
