"""Generate a small synthetic league dataset that is far dirtier than real data.

Keys are skewed: a placeholder player id accounts for a third of the stat lines, and one game id
and one team are overrepresented. Any optional value can be null, and any double NaN or infinite.
Ids are neither contiguous nor chronological, rows are duplicated, and each table is randomly
split across several files.
"""

import random
import shutil
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downfield.sources.schemas import SCHEMAS

PLACEHOLDER = "UNKNOWN"
FILES_PER_TABLE = 3

TABLE_SCHEMAS = SCHEMAS | {
    "players": "gsis_id string, display_name string, pos string, birth_date date",
    "schedules": """
        schedule_id bigint, game_id string, season int, week int, kickoff_at timestamp,
        home_team string, away_team string, spread_line double, total_line double,
        roof string, surface string, temp int, wind int
    """,
    "archive_stats": """
        line_id bigint, gsis_id string, player_name string, season int, week int, team string,
        targets bigint, rec bigint, receptions bigint, rec_yds bigint, receiving_tds bigint,
        kickoff_return_yards bigint, punt_return_yards bigint
    """,
}

# Synthetic names that are easily corrupted by a round trip through a text file.
EDGE_CASE_NAMES = [
    "",
    " ",
    " Padded ",
    "Last, First",
    'The "Jet"',
    '"',
    "Back\\slash\\",
    '\\"',
    "Two\nLines",
    "Windows\r\nLines",
    "Lone\rReturn",
    "\tTabbed",
    "Zoë Ñ 球 🏈",
    "NaN",
    "null",
    "#1",
]

_TEAMS = ["NORTH", "SOUTH", "EAST", "WEST"]
_NON_NULLABLE_COLUMNS = {"season", "week", "published_at"}


def write_source_file(
    data_dir: Path, table: str, rows: list[dict], file_stem: str = "part-0"
) -> None:
    """Write `rows` as one Parquet file of a source table. Missing columns are null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{file_stem}.parquet"
    )


def write_league(data_dir: Path, seed: int = 7) -> None:
    """Generate and write all seven source tables."""
    for table, rows in _LeagueGenerator(seed).tables().items():
        for file_index in range(FILES_PER_TABLE):
            write_source_file(
                data_dir, table, rows[file_index::FILES_PER_TABLE], f"part-{file_index}"
            )


def copy_initial_files(league_dir: str, data_dir: Path, tables: list[str]) -> None:
    """Copy the league dataset, including only the first file of each table in `tables`."""

    def get_ignored_files(directory: str, names: list[str]) -> list[str]:
        return sorted(names)[1:] if Path(directory).stem in tables else []

    shutil.copytree(league_dir, data_dir, ignore=get_ignored_files)


def copy_remaining_files(league_dir: str, data_dir: Path) -> None:
    shutil.copytree(league_dir, data_dir, dirs_exist_ok=True)


def make_game(stat_id: int, week: int, receptions: int | None) -> dict:
    """Build a minimal 2024 stat line for receiver A whose PPR points equal `receptions`."""
    base_row = {
        "stat_id": stat_id,
        "player_id": "A",
        "position": "WR",
        "season": 2024,
        "week": week,
    }
    return base_row | {
        "receptions": receptions,
        "receiving_yards": 0,
        "receiving_tds": 0,
    }


class _LeagueGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        positions = ["WR"] * 36 + ["TE"] * 6 + ["RB"] * 6 + ["QB", "wr", "WR "]
        self.positions = {
            f"P{index:02d}": position for index, position in enumerate(positions)
        }
        self.talent = {player: self.random.uniform(1, 10) for player in self.positions}

    def tables(self) -> dict[str, list[dict]]:
        games = [
            self._game(season, week, home_index)
            for season in (2014, 2015, 2019, 2021, 2022, 2023, 2024, 2025, 2026)
            for week in (1, 2, 3, 5, 6, 7, 18, 19)
            for home_index in (0, 2)
        ]
        base_lines = [line for game in games for line in self._lines(game)]
        lines = self._landed(
            base_lines + self._revised(base_lines, "receiving_yards"), "stat_id"
        )
        known_player_lines = [
            line for line in base_lines if line["player_id"] != PLACEHOLDER
        ]
        estimates = [
            self._estimate(line)
            for line in known_player_lines + self._some(base_lines, 0.02)
        ]
        reports = [
            self._report(line) for line in self._some(base_lines, 0.2) for _ in range(3)
        ]
        players = [
            {"gsis_id": player, "pos": position, "birth_date": date(1999, 1, 1)}
            for player, position in [
                *self.positions.items(),
                (PLACEHOLDER, "WR"),
                ("P03", "TE"),
            ]
        ]
        schedules = games[1:] + self._revised(games, "temp", 0.2)
        return {
            "player_stats": lines,
            "stat_corrections": self._with_copies(self._corrections(lines)),
            "archive_stats": self._landed(
                list(map(self._archived, base_lines)), "line_id"
            ),
            "players": self._with_copies(
                [self._spoiled(row, "gsis_id") for row in players[1:]]
            ),
            "schedules": self._with_copies(
                self._landed(schedules, "schedule_id", "game_id")
            ),
            "ff_opportunity": self._landed(
                estimates + self._revised(estimates, "expected_yards"), "opp_id"
            ),
            "injuries": self._with_copies(self._landed(reports, "report_id")),
        }

    def _game(self, season: int, week: int, home_index: int) -> dict:
        teams = _TEAMS[week % 4 :] + _TEAMS[: week % 4]
        season_start = datetime(
            season, 9, 1, self.random.choice([0, 17, 23]), tzinfo=timezone.utc
        )
        return {
            "game_id": f"{season}_{week}_{teams[home_index]}",
            "season": season,
            "week": week,
            "kickoff_at": season_start + timedelta(weeks=week),
            "home_team": teams[home_index],
            "away_team": teams[home_index + 1],
            "spread_line": self.random.randint(-20, 20) / 2,
            "total_line": self.random.randint(70, 110) / 2,
            "roof": self.random.choice(
                ["outdoors", "closed", "dome", "Retractable DOME"]
            ),
            "surface": "grass",
            "temp": self.random.randint(10, 95),
            "wind": self.random.randint(5, 20),
        }

    def _lines(self, game: dict) -> list[dict]:
        teams = [game["home_team"], game["away_team"]]
        lines = []
        for team, opponent in (teams, teams[::-1]):
            roster = list(self.positions)[_TEAMS.index(team) :: len(_TEAMS)]
            for player in self._some(roster, 0.65) + [PLACEHOLDER] * 4:
                lines.append(self._line(game, player, team, opponent))
        return lines

    def _line(self, game: dict, player: str, team: str, opponent: str) -> dict:
        choice = self.random.choice
        randint = self.random.randint
        targets = max(0, round(self.random.gauss(self.talent.get(player, 1), 2)))
        receptions = randint(0, targets + 1)
        return {
            "player_id": player,
            "player_name": f"N.{player[:2]}",
            "player_display_name": choice(EDGE_CASE_NAMES),
            "position": choice([self.positions.get(player, "WR")] * 20 + ["TE"]),
            "season": game["season"],
            "week": game["week"],
            "season_type": "REG" if game["week"] <= 18 else "POST",
            "game_id": choice([game["game_id"]] * 5 + ["2021_1_SOUTH"]),
            "team": choice([team] * 5 + ["SOUTH"]),
            "opponent_team": opponent,
            "carries": choice([0, 0, 0, 2]),
            "targets": targets,
            "receptions": receptions,
            "receiving_yards": receptions * randint(-1, 20),
            "receiving_tds": randint(0, receptions // 3),
            "receiving_air_yards": targets * randint(0, 15),
            "receiving_yards_after_catch": receptions * randint(0, 6),
            "target_share": targets / randint(25, 40),
            "air_yards_share": self.random.random(),
            "wopr": self.random.random(),
            "kickoff_return_yards": choice([0, None, 30]),
            "punt_return_yards": choice([0, 0, -30, 8]),
            "published_at": game["kickoff_at"]
            + timedelta(hours=choice([-2, 5, 48, 400]), microseconds=choice([0, 1])),
        }

    def _estimate(self, line: dict) -> dict:
        metrics = """
            expected_receptions expected_yards expected_tds rec_fantasy_points_exp
            rush_fantasy_points_exp fantasy_points_exp opportunity_share
        """.split()
        delay = timedelta(hours=self.random.choice([1, 1, 1, -168, 168, 169, -169]))
        return {
            **line,
            **{name: line["targets"] * self.random.uniform(0.5, 2) for name in metrics},
            "max_air_yards": self.random.randint(-5, 60),
            "published_at": line["published_at"] + delay,
        }

    def _report(self, line: dict) -> dict:
        statuses = [
            "Out",
            " out ",
            "DOUBTFUL",
            "Questionable",
            "Probable",
            "\tOut",
            "",
            " ",
        ]
        hours = self.random.choice([5, 48, 48, 100])
        return {
            **line,
            "gsis_id": line["player_id"],
            "report_status": self.random.choice(statuses),
            "date_modified": line["published_at"] - timedelta(hours=hours),
            "note": self.random.choice(EDGE_CASE_NAMES),
        }

    def _archived(self, line: dict) -> dict:
        return {
            **line,
            "gsis_id": line["player_id"],
            "rec": line["receptions"],
            "receptions": self.random.choice([None, 0, 9]),
            "rec_yds": line["receiving_yards"],
        }

    def _corrections(self, lines: list[dict]) -> list[dict]:
        choice = self.random.choice
        corrections = []
        for line in self._some(lines, 0.008):
            stat_id = line["stat_id"] + choice([0, 0, 0, 1])
            for _ in range(self.random.randint(1, 4)):
                changes = [
                    {},
                    {"receiving_yards": 99, "wopr": None},
                    {"receptions": None},
                    {"player_id": choice([*self.positions, None])},
                    {"season": 2022, "position": "WR"},
                ]
                published_at = datetime(2020, 1, choice([1, 2]), tzinfo=timezone.utc)
                status = {
                    "is_void": self.random.random() < 0.25,
                    "published_at": published_at,
                }
                corrections.append(
                    {**line, **choice(changes), **status, "stat_id": stat_id}
                )
        return self._numbered(corrections, "correction_id")

    def _some(self, rows: list, fraction: float) -> list:
        return [row for row in rows if self.random.random() < fraction]

    def _revised(
        self, rows: list[dict], column: str, fraction: float = 0.03
    ) -> list[dict]:
        sampled_rows = self._some(rows, fraction)
        return [
            {**row, column: row[column] + self.random.choice([0, 3])}
            for row in sampled_rows
        ]

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._some(rows, 0.15)

    def _spoiled(self, row: dict, *protected_columns: str) -> dict:
        def maybe_corrupt(value: object) -> object:
            non_finite = (
                [float("nan"), float("inf")] if isinstance(value, float) else []
            )
            return (
                self.random.choice([None, *non_finite])
                if self.random.random() < 0.01
                else value
            )

        nullable_columns = [
            name
            for name in row
            if name not in {*_NON_NULLABLE_COLUMNS, *protected_columns}
        ]
        return row | {name: maybe_corrupt(row[name]) for name in nullable_columns}

    def _numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        ids = self.random.sample(range(-(10**12), 10**12, 2), len(rows))
        shuffled = self.random.sample(rows, len(rows))
        return [
            {**row, id_column: row_id}
            for row, row_id in zip(shuffled, ids, strict=True)
        ]

    def _landed(
        self, rows: list[dict], id_column: str, *protected_columns: str
    ) -> list[dict]:
        return self._numbered(
            [self._spoiled(row, *protected_columns) for row in rows], id_column
        )
