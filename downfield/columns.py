"""Column names shared across the library, and the checks that find them in a table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

POINTS = "ppr_points"
LABEL = "next_week_ppr_points"
MOMENTUM = "ppr_points_minus_roll3"
PLAYER_WEEK_KEYS = ("player_id", "season", "week")
LINE_KEYS = ("stat_id", *PLAYER_WEEK_KEYS)

# The names a column goes by in different source layouts, the preferred one first.
PLAYER_ID_ALIASES = ("player_id", "gsis_id")
PLAYER_KEY_CANDIDATES = (*PLAYER_ID_ALIASES, "player_name")
POSITION_ALIASES = ("position", "pos")
LINE_ID_ALIASES = ("stat_id", "line_id")

# Row numbers given on landing. Together they identify a row of a feature table.
ROW_ID_COLUMNS = (*LINE_ID_ALIASES, "opp_id")


class MissingColumnError(ValueError):
    """A step was given a table that lacks a column it cannot do without."""


def existing_columns(table: DataFrame, names: Iterable[str]) -> list[str]:
    """The names that are columns of the table, in the order given."""
    available = set(table.columns)
    return [name for name in names if name in available]


def quoted(name: str) -> str:
    """A column name as it is written in SQL."""
    return "`" + name.replace("`", "``") + "`"


def keep(table: DataFrame, names: Iterable[str]) -> DataFrame:
    """Narrow a table to those of the named columns that it has, each once, in the order given."""
    # For wide tables this plans much faster than `select`, which makes a Column of every name.
    return table.selectExpr(*map(quoted, existing_columns(table, dict.fromkeys(names))))


def find_column(table: DataFrame, names: Sequence[str]) -> str | None:
    """The preferred name under which the table holds a column, if it holds it at all."""
    return next(iter(existing_columns(table, names)), None)


def resolve_column(table: DataFrame, names: Sequence[str], purpose: str) -> str:
    """Like `find`, for a column that `purpose` cannot do without."""
    name = find_column(table, names)
    if name is None:
        raise MissingColumnError(f"{purpose} needs a column named {' or '.join(names)}")
    return name


def require_columns(table: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Stop unless the table has every one of the columns."""
    available = set(table.columns)
    missing = [name for name in names if name not in available]
    if missing:
        raise MissingColumnError(
            f"{purpose} needs the missing columns: {', '.join(missing)}"
        )


def numeric_columns(table: DataFrame, excluding: Iterable[str] = ()) -> list[str]:
    """The table's numeric columns, in table order."""
    excluded = set(excluding)
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
