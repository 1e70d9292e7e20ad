"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from downfield.operators.sequences import sequences


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    row_id: str,
    event_time: str,
    event_id: str,
) -> DataFrame:
    """Join each row to the latest event with the same key and a strictly earlier timestamp.

    Timestamp ties are broken by the highest event ID. The event columns are null if there is no
    match; null keys and timestamps never match.

    Rows and events are unioned into one timeline per key instead of joined pairwise, so the cost
    scales with the sum of their sizes rather than the product.
    """
    value_cols = [
        name for name in events.columns if name not in (*keys, event_time, event_id)
    ]
    left_df = df.withColumns(
        {"_time": col(row_time), "_is_event": lit(False), "_id": col(row_id)}
    )
    right_df = events.dropna(subset=[*keys, event_time]).select(
        *keys,
        col(event_time).alias("_time"),
        lit(True).alias("_is_event"),
        col(event_id).alias("_id"),
        struct(event_time, event_id, *value_cols).alias("_event"),
    )
    timeline_df = left_df.unionByName(right_df.distinct(), allowMissingColumns=True)
    return (
        sequences(timeline_df, keys, ["_time", "_is_event", "_id"])
        .with_earlier_maxima({"_known": col("_event")})
        .rows()
        .where(~col("_is_event"))
        .select(*df.columns, "_known.*")
    )
