"""Game context features: venue, roof, wind and injury status."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, trim, when

WINDY_THRESHOLD_MPH = 15


def home_flag(team_col: str = "team", home_team_col: str = "home_team") -> Column:
    """Return 1 if the row's team is the home team, 0 if not, and null if either is null."""
    return (col(team_col) == col(home_team_col)).cast("tinyint")


def dome_flag(roof_col: str = "roof") -> Column:
    """Return 1 if the roof description contains 'dome', else 0 (including 'closed' and null)."""
    return when(lower(roof_col).contains("dome"), 1).otherwise(0).cast("tinyint")


def venue() -> Column:
    """Map `is_home` to 'home', 'away' or 'unknown'."""
    is_home = col("is_home")
    return when(is_home == 1, "home").when(is_home == 0, "away").otherwise("unknown")


def roof_type() -> Column:
    """Map `is_dome` to 'dome' or 'other'."""
    return when(col("is_dome") == 1, "dome").otherwise("other")


def wind_band() -> Column:
    """Bucket wind speed into 'calm', 'windy' or 'unknown'."""
    wind = col("wind")
    return (
        when(wind.isNull(), "unknown")
        .when(wind < WINDY_THRESHOLD_MPH, "calm")
        .otherwise("windy")
    )


def injury_status() -> Column:
    """Trim and lowercase `report_status`, converting blank values to null."""
    return nullif(lower(trim("report_status")), lit(""))
