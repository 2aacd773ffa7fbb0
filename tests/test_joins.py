import pytest
from pyspark.sql import functions as F

from clickloom.operators.joins import BROADCAST_CONFIG_KEY, size_aware_join, skew_join
from clickloom.operators.lookup import LookupTable, found
from clickloom.sources.storage import materialize
from clickloom.sources.tables import create_small_table
from tests.support import physical_plan

# Synthetic categories that expose quoting and escaping bugs.
EDGE_CASE_STRINGS = (
    "",
    "'",
    '"',
    "\\",
    "\\u0041",
    "${env:HOME}",
    "{x}",
    "%_\\%",
    "a\nb\t\0",
    "\U0001f600",
    "b:x",
)


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_distributes_and_preserves_duplicate_hot_key_rows(spark):
    skewed_df = spark.range(600_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 7, id) AS key"
    )
    lookup_df = spark.range(500_000).selectExpr("int(id) AS key", "2 * id AS doubled")
    joined_df = skew_join(skewed_df, lookup_df, ["key"])
    agg_exprs = ("count(*)", "sum(doubled)")
    assert (
        joined_df.selectExpr(*agg_exprs).head()
        == skewed_df.join(lookup_df, "key").selectExpr(*agg_exprs).head()
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.max() < 1.6 * partition_sizes.mean()


@pytest.mark.parametrize("rows, broadcast", [(10, True), (1000, False)])
def test_size_aware_join_broadcasts_only_small_tables(
    spark, as_if_large, rows, broadcast
):
    joined_df = size_aware_join(spark.range(5), spark.range(rows), ["id"])
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize(
    "budget, joins",
    [
        (10**8, set()),
        (20_000, {"BroadcastHashJoin"}),
        (2000, {"BroadcastHashJoin", "SortMergeJoin"}),
        (0, {"SortMergeJoin"}),
    ],
)
def test_all_lookup_strategies_return_same_values(spark, configure, budget, joins):
    configure({BROADCAST_CONFIG_KEY: budget})
    codes = {("a", category): code for code, category in enumerate(EDGE_CASE_STRINGS)}
    codes |= {("b", str(number)): 100 + number for number in range(100)} | {
        ("b", "x"): -5
    }
    entries = [(*key, code) for key, code in codes.items()]
    lookup_table = LookupTable(
        create_small_table(spark, entries, "feature STRING, category STRING, code INT"),
        "code",
    )
    records = [
        (n, a, (str(9 * n), "x", None)[n % 3], "x")
        for n, a in enumerate([*EDGE_CASE_STRINGS, None, "x"])
    ]
    df = materialize(
        create_small_table(spark, records, "id BIGINT, a STRING, b STRING, c STRING")
    )

    enriched_df = lookup_table.attach(df, {name: name for name in "abc"})

    plan = physical_plan(enriched_df)
    assert {
        join for join in ("BroadcastHashJoin", "SortMergeJoin") if join in plan
    } == joins
    assert sorted(
        map(tuple, enriched_df.select("id", *map(found, "abc")).collect())
    ) == [(n, codes.get(("a", a)), codes.get(("b", b)), None) for n, a, b, _ in records]


@pytest.mark.parametrize("budget", [10**8, 2000, 0])
def test_lookup_handles_duplicate_row_ids(spark, configure, budget):
    configure({BROADCAST_CONFIG_KEY: budget})
    lookup_df = spark.range(200).selectExpr(
        "'a' AS feature", "string(id) AS category", "id AS code"
    )
    df = spark.range(300).selectExpr("7 AS id", "string(id) AS a")
    enriched_df = (
        LookupTable(lookup_df, "code").attach(df, {"a": "a"}).select("a", found("a"))
    )
    assert dict(enriched_df.collect()) == {
        str(n): n if n < 200 else None for n in range(300)
    }


def test_hot_keys_are_broadcast_even_when_unmatched(spark):
    lookup_df = spark.range(900).selectExpr(
        "'a' AS feature", "string(id) AS category", "id AS code"
    )
    df = spark.range(900).selectExpr("array('5', 'new', string(id))[int(id % 3)] AS a")
    hot_keys_df = LookupTable(lookup_df, "code")._most_frequent(
        df, {"a": "a"}, room=500
    )
    assert dict(hot_keys_df.collect()) == {"a:5": 5, "a:new": None}
