"""Tests for incremental ingestion: only new payloads are parsed, and the resulting tables match a single full load."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from formcast.jobs import ingest
from formcast.operators.leagues import NUM_BUCKETS_CONF_KEY
from formcast.plans.feeds_sql import REFRESHED_FACTS_SQL
from formcast.sources.schemas import FACTS, HISTORIES, PAYLOADS, PLAYERS, TEAMS
from formcast.sources.store import StoredTable
from formcast.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.rows import season_time, make_export_table, make_payload

HOURS_PER_WEEK = 7 * 24


class IntakeHarness:
    """Writes synthetic payloads to an input directory and records which payload IDs each job parses."""

    def __init__(self, spark, base_dir, monkeypatch):
        self.spark = spark
        self.input_dir = str(base_dir / "in")
        self.data_dir = str(base_dir / "data")
        self._files = base_dir / "in" / f"{PAYLOADS.name}.parquet"
        self._count = 0
        self.parsed = []
        self._files.mkdir(parents=True)
        original_landing = ingest.Landing
        monkeypatch.setattr(
            ingest,
            "Landing",
            lambda payloads_df: self._note(payloads_df)
            or original_landing(payloads_df),
        )

    def run(self, *payloads, job=ingest.refresh):
        payloads_with_ids = [
            {"payload_id": self._count + n, **payload}
            for n, payload in enumerate(payloads)
        ]
        if payloads_with_ids:
            pq.write_table(
                make_export_table(PAYLOADS, payloads_with_ids),
                self._files / f"{self._count}.parquet",
            )
        self._count, self.parsed = self._count + len(payloads), []
        return job(self.spark, self.input_dir, self.data_dir)

    def stored(self, table_name):
        return StoredTable(self.spark, self.data_dir, table_name).read()

    def _note(self, payloads_df):
        self.parsed = [
            payload_id for (payload_id,) in to_sorted_tuples(payloads_df, "payload_id")
        ]


@pytest.fixture
def weeks(spark, tmp_path, monkeypatch):
    return IntakeHarness(spark, tmp_path, monkeypatch)


def stop(*_):
    raise InterruptedError


def test_out_of_order_incremental_loads_match_full_load(spark, sample_dir, tmp_path):
    payloads = pq.read_table(f"{sample_dir}/{PAYLOADS.name}.parquet")
    payloads_dir = tmp_path / f"{PAYLOADS.name}.parquet"
    payloads_dir.mkdir()
    ingest.load_exports(spark, sample_dir, str(tmp_path / "data"))
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(payloads.num_rows), 3)
    ):
        pq.write_table(payloads.take(row_indices), payloads_dir / f"{batch_id}.parquet")
        facts_df = ingest.refresh(spark, str(tmp_path), str(tmp_path / "data"))
    assert_same_rows(facts_df, run_sql(REFRESHED_FACTS_SQL, sample_dir))


def test_late_arriving_player_resolves_pending_summary_without_reparsing(
    weeks, monkeypatch
):
    summary = make_payload(
        "summary", {"element": 1, "total_points": 3}, {"element": 2, "total_points": 8}
    )
    facts_df = weeks.run(
        *[make_payload(feed, {}) for feed in ("teams", "fixtures", "players")],
        summary,
        job=ingest.fetch,
    )
    assert to_sorted_tuples(facts_df, "player_id") == [(1,)] and to_sorted_tuples(
        weeks.stored(ingest.PENDING_RECORDS), "player_id"
    ) == [(2,)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "match_facts", stop)
        weeks.run(
            make_payload(
                "players", {"id": 1}, {"id": 2}, fetched_at=season_time(HOURS_PER_WEEK)
            )
        )
    facts_df = weeks.run()
    assert weeks.parsed == [4] and to_sorted_tuples(
        facts_df, "player_id", "total_points"
    ) == [(1, 3), (2, 8)]
    assert weeks.stored(ingest.PENDING_RECORDS).isEmpty()
    assert weeks.run().count() == 2 and weeks.parsed == []


def test_new_season_refresh_does_not_rewrite_old_season_files(spark, weeks, request):
    def list_league_files(league_id: int) -> set[Path]:
        files = Path(weeks.data_dir).glob("*.parquet/bucket=*/part-*")
        return {
            file
            for file in files
            if league_id in pq.ParquetFile(file).read()["league_id"].to_pylist()
        }

    spark.conf.set(NUM_BUCKETS_CONF_KEY, "1")
    request.addfinalizer(lambda: spark.conf.unset(NUM_BUCKETS_CONF_KEY))
    feeds = ("teams", "fixtures", "players", "summary")
    old_league = 1
    new_league = 5000
    weeks.run(
        *[
            make_payload(feed, {}, league_id=league)
            for league in (old_league, new_league)
            for feed in feeds
        ],
        job=ingest.fetch,
    )
    files_before = list_league_files(old_league)
    facts_df = weeks.run(
        make_payload(
            "summary",
            {"total_points": 7},
            league_id=new_league,
            fetched_at=season_time(HOURS_PER_WEEK),
        )
    )
    assert to_sorted_tuples(facts_df, "league_id", "total_points") == [
        (old_league, 0),
        (new_league, 7),
    ]
    assert list_league_files(
        old_league
    ) == files_before and f"{FACTS.name}.parquet" in {
        file.parents[1].name for file in files_before
    }


def test_schema_evolution_adds_columns_for_new_payload_fields(spark, weeks):
    weeks.run(
        make_payload("players", {}),
        make_payload("players", {"squad_number": 9}, league_id=2),
        job=ingest.fetch,
    )
    new_fields = {
        "form": 1.5,
        "loaned": True,
        "order": 'say "é"',
        "Odd name": 1,
        "place": 2,
        "agent": {"id": [7]},
    }
    later_payload = make_payload(
        "players",
        new_fields | {"squad_number": "ten"},
        {"id": 2, "form": 2, "loaned": None},
        fetched_at=season_time(1),
    )
    weeks.run(
        later_payload, make_payload("summary", {"tackles": 4, "first_name": "No clash"})
    )

    players_df = weeks.stored(PLAYERS.name)
    added_columns = ["squad_number", "form", "loaned", "order"]
    assert [dict(players_df.dtypes)[name] for name in added_columns] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert to_sorted_tuples(players_df, "league_id", "player_id", *added_columns) == [
        (1, 1, None, 1.5, True, 'say "é"'),
        (1, 2, None, 2.0, None, None),
        (2, 1, 9, None, None, None),
    ]
    expected_other_fields = {
        "squad_number": '"ten"',
        "Odd name": "1",
        "place": "2",
        "agent": '{"id":[7]}',
    }
    assert [
        row.other_fields
        for row in players_df.orderBy("league_id", "player_id").collect()
    ] == [expected_other_fields, {}, {}]
    assert to_sorted_tuples(weeks.stored(HISTORIES.name), "tackles", "first_name") == [
        (4, "No clash")
    ]
    assert read_table(spark, weeks.data_dir, PLAYERS).columns == list(PLAYERS.columns)
