"""Tests for ingesting raw JSON payloads. All bodies, including the malformed ones, are synthetic."""

import json

import pytest

from formcast.jobs import ingest
from formcast.plans.feeds_sql import REFRESHED_FACTS_SQL
from formcast.sources.schemas import FACTS, PAYLOADS, PLAYERS
from formcast.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import season_time, make_payload, write_input_tables


def test_repeated_upsert_reports_original_actions(spark, tmp_path):
    existing_rows = [
        {"fixture_id": n, "bps": 1, "fetched_at": season_time(hour)}
        for n, hour in enumerate([0, 0, 5, 9, 0])
    ]
    incoming_records = [
        {"fixture": 0, "bps": 1},
        {"fixture": 1},
        {"fixture": 2, "bps": 2},
        {"fixture": 3},
        {"fixture": 5},
    ]
    payloads = [
        make_payload("players", {}),
        make_payload("summary", *incoming_records, fetched_at=season_time(5)),
    ]
    input_dir = write_input_tables(
        tmp_path / "in", histories=existing_rows, payloads=payloads
    )
    data_dir = str(tmp_path / "data")
    ingest.load_exports(spark, input_dir, data_dir)
    for _ in range(2):
        assert to_sorted_tuples(
            ingest.merge_histories(spark, input_dir, data_dir),
            "fixture_id",
            "bps",
            "action",
        ) == [
            (0, 1, "unchanged"),
            (1, None, "updated"),
            (2, 2, "updated"),
            (3, 1, "unchanged"),
            (4, 1, "unchanged"),
            (5, None, "inserted"),
        ]


def test_repeated_player_merge_logs_each_change_once(spark, tmp_path):
    existing_rows = [
        *({"player_id": n} for n in (1, 2, 3)),
        {"league_id": 2},
        {"league_id": 3},
    ]
    incoming_records = [
        {"id": 1, "news": "fit"},
        {"id": 2, "chance_of_playing_next_round": 0},
        {"id": 4},
    ]
    payloads = [
        make_payload("players", *incoming_records, {"id": 3, "team": None}),
        make_payload("players", league_id=3),
    ]
    input_dir = write_input_tables(
        tmp_path / "in", players=existing_rows, payloads=payloads
    )
    data_dir = str(tmp_path / "data")
    ingest.store_exports(spark, input_dir, data_dir, [PLAYERS])
    for _ in range(2):
        changes = to_sorted_tuples(
            ingest.merge_players(spark, input_dir, data_dir),
            "league_id",
            "player_id",
            "change",
        )
        assert changes == [
            (1, 2, "changed"),
            (1, 3, "removed"),
            (1, 4, "added"),
            (3, 1, "removed"),
        ]
    assert to_sorted_tuples(
        read_table(spark, data_dir, PLAYERS), "league_id", "player_id"
    ) == [(1, 1), (1, 2), (1, 4), (2, 1)]


def test_interrupted_refresh_recovers_on_next_run(
    spark, small_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    ingest.load_exports(spark, small_dir, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "match_facts", raise_interrupted)
        ingest.refresh(spark, small_dir, str(tmp_path))
    ingest.refresh(spark, small_dir, str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path), FACTS), run_sql(REFRESHED_FACTS_SQL, small_dir)
    )
