from pyspark.sql.functions import bit_xor, count, expr, spark_partition_id, xxhash64

from downfield.columns import PLAYER_WEEK_KEYS
from downfield.operators.enrich import add_opportunity
from downfield.operators.joins import semi_join, salted_left_join, null_safe_join
from downfield.runtime.sizing import MIN_SLICE_ROWS_SETTING
from tests.support.compare import assert_same_rows, values


def test_null_key_matches_only_in_null_safe_join(table):
    df = table("name string, key int", ("known", 1), ("unknown", None), ("other", 2))
    keys_df = table("key int", (1,), (None,), (1,))

    assert semi_join(df, keys_df, ["key"]).collect() == [("known", 1)]
    assert values(null_safe_join(df, keys_df, ["key"], "left_anti"), "name") == [
        "other"
    ]


def test_salted_join_balances_right_side_skew_and_matches_plain_join(
    spark, table, configure
):
    configure(MIN_SLICE_ROWS_SETTING, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    left = table("key long, line int", (0, 1), (0, 2), (1, 3), (-5, 4), (None, 5))
    right = spark.range(30_000).withColumn(
        "key", expr("if(id % 3 = 0, 0, nullif(id, 2))")
    )

    joined = salted_left_join(left, right, ["key"])

    assert_same_rows(joined, left.join(right, "key", "left"))
    partition_sizes = (
        joined.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert max(values(partition_sizes, "count")) < joined.count() / 2


def test_opportunity_join_balances_left_side_skew_without_aqe(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    key_exprs = (
        "string(if(id % 5 = 0, 0, id % 997)) AS player_id",
        "2024 AS season",
        "1 AS week",
    )
    stats = spark.range(1_200_000).selectExpr("id AS stat_id", *key_exprs)
    opportunity = spark.range(8).selectExpr(
        "id AS opp_id", *key_exprs, "1e0 AS expected_yards"
    )

    joined = add_opportunity(stats, opportunity)

    expected = stats.join(opportunity, list(PLAYER_WEEK_KEYS), "left")
    checksum_exprs = (count("*"), bit_xor(xxhash64(*joined.columns)))
    assert joined.agg(*checksum_exprs).first() == expected.agg(*checksum_exprs).first()
    partition_sizes = (
        joined.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    assert (
        max(values(partition_sizes, "count"))
        < 2 * joined.count() / partition_sizes.count()
    )


def test_salted_join_matches_plain_join_with_skew_on_both_sides(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 20)
    left = spark.range(900).selectExpr(
        "id AS line", "if(id < 600, nullif(id % 4, 3), id) AS key"
    )
    right = spark.range(900).selectExpr(
        "id", "if(id < 200, id % 2 * 700, id % 698 + 2) AS key"
    )

    assert_same_rows(
        salted_left_join(left, right, ["key"]), left.join(right, "key", "left")
    )
