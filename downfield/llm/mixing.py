"""Mix data sources to target weights using systematic sampling.

Within each source, a cumulative sum assigns every document an interval whose length is its expected
number of copies. All intervals are shifted by one random offset, and a document is sampled once per
integer in its interval. Because documents are sorted by size, each source deviates from its target
by less than the size of its longest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from downfield.llm.tables import (
    hash_bucket,
    row_identity_key,
    select_by_identity,
    staged,
    with_prefix_sum,
)
from downfield.llm.words import word_count
from downfield.operators.joins import null_safe_join
from downfield.runtime.literals import create_small_df

# Sum copies as fixed-point integers (ticks) so that the results do not depend on partitioning.
_TICKS_PER_COPY = 10**12
_TICKS_TYPE = "decimal(20, 0)"


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: `budget` times the corpus word count, allocated to sources by weight.

    `weights` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned cyclically to the sources in code point order, nulls last. Each source is
    capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    documents: DataFrame,
    mixture: MixtureConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return `doc_id`, `source`, `size` (in words), `source_size`, `target` and `copies` per row.

    A null source is treated as its own source, and null text has size 0. A source with no words has
    a target of 0 and is not sampled. Duplicate rows and rows with a null ID are counted separately.
    The plan is deterministic for a given input and seed. Its `identity` column is the join key back
    to the documents.
    """
    doc_sizes_df = staged(
        documents.select(
            col(doc_id).alias("doc_id"),
            col(source).alias("source"),
            word_count(text).alias("size"),
            row_identity_key(doc_id, source, text=text).alias("identity"),
        )
    )
    sources_df = staged(
        doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets_df = _add_source_targets(
        staged(_add_source_weights(sources_df, mixture.weights)), mixture
    )
    joined_df = null_safe_join(
        doc_sizes_df, targets_df.drop("weight"), ["source"], "inner"
    )

    seed = lit(mixture.seed)
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    expected_ticks = (sampling_rate * _TICKS_PER_COPY).cast(_TICKS_TYPE)
    sort_keys = ["size", xxhash64(seed, "identity")]
    cumulative_df = with_prefix_sum(
        joined_df, "earlier", expected_ticks, ["source"], sort_keys
    )
    start_tick = col("earlier") + hash_bucket(seed, "source", among=_TICKS_PER_COPY)
    num_copies = call_function(
        "div", start_tick % _TICKS_PER_COPY + expected_ticks, lit(_TICKS_PER_COPY)
    )
    return cumulative_df.withColumn("copies", num_copies).drop("earlier")


def mix_sources(
    documents: DataFrame,
    mixture: MixtureConfig,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the input rows unchanged, each repeated zero or more times according to `plan_mix`.

    Rows with the same ID, source and text are the same document, and one of them represents all.
    """
    plan_df = plan_mix(documents, mixture, doc_id, text, source)
    copy_counts_df = plan_df.groupBy("identity").agg(F.sum("copies").alias("copies"))
    return select_by_identity(
        documents, row_identity_key(doc_id, source, text=text), copy_counts_df
    )


def _add_source_weights(
    sources_df: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_small_df(
            sources_df.sparkSession, weight_rows, "source string, weight double"
        )
        return null_safe_join(sources_df, weights_df, ["source"], "left").fillna(
            0.0, "weight"
        )
    indexed_df = with_prefix_sum(
        sources_df, "place", lit(1), [], [asc_nulls_last("source")]
    )
    weight_index = (col("place") % len(weights)).cast("int")
    return indexed_df.withColumn(
        "weight", lit(list(map(float, weights)))[weight_index]
    ).drop("place")


def _add_source_targets(sources_df: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Allocate target word counts by water-filling until the budget is met or all sources are capped."""
    weight = col("weight")
    capacity = col("source_size") * float(mixture.max_epochs)

    def sum_if(value: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0))

    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            sum_if(capacity, is_capped),
            sum_if(weight, ~is_capped),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (mixture.budget * total_words - capped_words)
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources_df.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight
