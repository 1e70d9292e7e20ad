import pytest

from downfield.operators import lines
from tests.support.compare import values


def test_scoring_columns_are_renamed_to_short_names(table):
    raw = table("receptions long, receiving_yards long, receiving_tds long", (5, 80, 1))

    assert lines.normalize_stat_names(raw).columns == ["rec", "rec_yds", "rec_td"]


def test_rename_is_skipped_if_target_column_exists(table):
    raw = table("receptions long, rec long, receiving_tds long", (9, None, 1))

    assert lines.normalize_stat_names(raw).first().asDict() == {
        "receptions": 9,
        "rec": None,
        "rec_td": 1,
    }


def test_ppr_points_are_computed_from_receptions_yards_and_touchdowns(table):
    stats = table(
        "rec long, rec_yds long, rec_td long", (5, 80, 1), (0, -5, 0), (5, None, 1)
    )

    assert values(lines.add_fantasy_points(stats), "ppr_points") == [19.0, -0.5, None]


def test_ppr_points_are_not_added_if_scoring_column_is_missing(table):
    assert lines.add_fantasy_points(table("rec long, rec_yds long")).columns == [
        "rec",
        "rec_yds",
    ]


def test_position_filter_requires_exact_match(table):
    players = table(
        "position string", ("WR",), ("RB",), ("wr",), ("WR ",), (None,), ("WR",)
    )

    assert values(lines.filter_by_positions(players), "position") == ["WR", "WR"]
    assert values(lines.filter_by_positions(players, ["RB"]), "position") == ["RB"]


def test_position_filter_warns_and_keeps_all_rows_if_column_is_missing(table):
    with pytest.warns(UserWarning, match="position"):
        assert lines.filter_by_positions(table("player_id string", ("A",))).count() == 1


@pytest.mark.parametrize(
    ("targets", "kickoff_yards", "punt_yards", "is_kept"),
    [
        (3, 25, 0, True),
        (0, 25, None, False),
        (None, 25, 0, False),
        (0, 0, 0, True),
        (None, None, None, True),
        (0, -3, 0, True),
        (0, 4, -4, True),
    ],
)
def test_only_return_only_games_are_dropped(
    table, targets, kickoff_yards, punt_yards, is_kept
):
    game = table(
        "targets long, kickoff_return_yards long, punt_return_yards long",
        (targets, kickoff_yards, punt_yards),
    )

    assert lines.drop_return_only(game).count() == is_kept


@pytest.mark.parametrize("column", ["unrelated", "targets", "kickoff_return_yards"])
def test_no_games_are_dropped_if_offense_or_return_columns_are_missing(table, column):
    assert lines.drop_return_only(table(f"{column} long", (0,), (25,))).count() == 2


def test_select_receiver_fields_uses_display_order_and_skips_missing_columns(table):
    raw = table("targets long, passing_yards long, player_id string")

    assert lines.select_receiver_fields(raw).columns == ["player_id", "targets"]
