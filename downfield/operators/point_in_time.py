"""Point-in-time lookups of a player's games, excluding stat lines and corrections published later."""

import bisect
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    unix_micros,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from downfield.columns import POINTS
from downfield.operators.corrections import PRECEDENCE_COLUMNS
from downfield.operators.ranking import top_n_per_key
from downfield.operators.sequences import sequences
from downfield.runtime.sizing import get_min_slice_rows
from downfield.runtime.workspace import materialize

LOOKUP_KEYS = ("player_id", "next_season", "next_week", "cutoff")

_ORDER_COLUMNS = ("season", "week", "stat_id")
_STAT_COLUMNS = (POINTS, "targets")

# Lookups sort first on timestamp ties, since they must only see strictly earlier events.
_ASKED, _SUPERSEDED, _PUBLISHED = range(3)
_BATCH_ROWS = 10_000


def build_line_versions(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each version of a stat line, valid after `published_at` until any `superseded_at`.

    A correction overrides the original line regardless of timestamps, so an original published
    after its correction was never valid and is excluded.
    """
    deduplicated_df = corrections.dropDuplicates(["correction_id"])
    correction_seqs = sequences(
        deduplicated_df, ["stat_id"], PRECEDENCE_COLUMNS, reach=1
    )
    lead_columns = {
        "superseded_at": lead("published_at").over(correction_seqs.window())
    }
    corrected_df = (
        correction_seqs.with_columns(lead_columns).rows().where(~col("is_void"))
    )
    first_correction_df = corrections.groupBy("stat_id").agg(
        F.min("published_at").alias("superseded_at")
    )
    originals_df = lines.join(first_correction_df, "stat_id", "left")
    superseded_at = col("superseded_at")
    versions_df = originals_df.unionByName(
        corrected_df.drop("correction_id", "is_void")
    )
    return versions_df.where(
        superseded_at.isNull() | (superseded_at > col("published_at"))
    )


def get_recent_games_as_of(
    lookups: DataFrame, versions: DataFrame, num_games: int
) -> DataFrame:
    """Return the player's last `num_games` games before each lookup's week, with a `rank`.

    Lookups are deduplicated on `LOOKUP_KEYS`. Each sees only the versions that were valid just
    before its `cutoff`, given in microseconds since the Unix epoch.

    Instead of being joined, versions and lookups are merged into one timeline per player and
    scanned in a single pass. If a player has too many versions for one task, they are split into
    hash buckets and that player's lookups are replicated to every bucket.
    """
    time_columns = {_PUBLISHED: "published_at", _SUPERSEDED: "superseded_at"}
    games_df = materialize(
        versions.select(
            "player_id", *_ORDER_COLUMNS, *_STAT_COLUMNS, *time_columns.values()
        )
    )
    num_buckets = ceil(count("*") / get_min_slice_rows(games_df.sparkSession)).alias(
        "parts"
    )
    skewed_players_df = materialize(
        games_df.groupBy("player_id").agg(num_buckets).where(col("parts") > 1)
    )

    def add_bucket_count(df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset="player_id")
            .join(skewed_players_df, "player_id", "left")
            .fillna(1, "parts")
        )

    event_times = map_from_arrays(
        lit(list(time_columns)), array(*map(unix_micros, time_columns.values()))
    )
    version_events_df = add_bucket_count(games_df).select(
        "player_id",
        pmod(xxhash64("stat_id"), "parts").alias("part"),
        explode(event_times).alias("kind", "time"),
        *_ORDER_COLUMNS,
        *_STAT_COLUMNS,
    )
    lookup_events_df = add_bucket_count(lookups.select(*LOOKUP_KEYS).distinct()).select(
        "player_id",
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
        lit(_ASKED).alias("kind"),
        col("cutoff").alias("time"),
        col("next_season").alias("season"),
        col("next_week").alias("week"),
    )
    schema = StructType(
        [
            *lookups[list(LOOKUP_KEYS)].schema,
            *games_df[[*_ORDER_COLUMNS, *_STAT_COLUMNS]].schema,
        ]
    )
    arrow_type = to_arrow_type(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        timelines = itertools.groupby(rows, key=lambda row: row[:2])
        results = (
            row
            for _, timeline in timelines
            for row in _scan_timeline(timeline, num_games)
        )
        while chunk := list(itertools.islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    candidates_df = (
        version_events_df.unionByName(lookup_events_df, allowMissingColumns=True)
        .dropna(subset="time")
        .repartition("player_id", "part")
        .sortWithinPartitions("player_id", "part", "time", "kind")
        .mapInArrow(scan_partition, schema)
    )
    return top_n_per_key(
        candidates_df, LOOKUP_KEYS, list(map(desc, _ORDER_COLUMNS)), num_games
    )


def _scan_timeline(timeline: Iterable[tuple], num_games: int) -> Iterator[tuple]:
    valid_games, stats_by_game = [], {}
    for player_id, _, event_type, event_time, season, week, stat_id, *stats in timeline:
        game = (season, week, stat_id)
        if event_type == _PUBLISHED:
            bisect.insort(valid_games, game)
            stats_by_game[game] = stats
        elif event_type == _SUPERSEDED:
            del valid_games[bisect.bisect_left(valid_games, game)]
        else:
            end = bisect.bisect_left(valid_games, (season, week))
            for prior_game in valid_games[max(end - num_games, 0) : end]:
                yield player_id, season, week, event_time, *prior_game, *stats_by_game[
                    prior_game
                ]
