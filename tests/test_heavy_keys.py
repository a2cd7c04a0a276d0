"""Tests for code paths reached only with skewed keys, large lookup tables, long chains and oversized name blocks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, spark_partition_id, when
from pyspark.sql.types import ArrayType

from profilemill.operators import history, quality
from profilemill.operators.graph import connected_components, shortest_hop_distances
from profilemill.operators.near_duplicates import near_duplicate_profiles
from profilemill.operators.skew import (
    first_per_key,
    build_heavy_key_predicate,
    lookup_join,
)
from profilemill.queries import history_sql, quality_sql
from profilemill.schemas import ARCHIVE, LONG, build_struct
from profilemill.session import overridden
from profilemill.sources.dataset import read_table
from tests.support import expected
from tests.support.awkward import START, profile
from tests.support.data import assert_same_rows, make_df, collect_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def skewed_rows(spark):
    """Return a DataFrame in which a third of the rows have key 0, a sixth a null key, and the rest unique keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id)
    return spark.range(6000, numPartitions=16).select(key.alias("key"), row_id)


def test_predicate_matches_only_heavy_keys(spark):
    df = skewed_rows(spark)
    assert build_heavy_key_predicate(df, ["key"]) is None
    assert {
        row.key
        for row in df.where(build_heavy_key_predicate(df, ["key"], 100)).collect()
    } == {0, None}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = skewed_rows(spark)
    lookup_df = spark.range(0, 6000, 4).select(
        col("id").alias("key"), explode(lit(["a", "b"])).alias("word")
    )
    with overridden(spark, NO_BROADCAST):
        assert_same_rows(
            lookup_join(df, lookup_df, ["key"], how, heavy_rows=100),
            collect_rows(df.join(lookup_df, "key", how)),
        )


@pytest.mark.parametrize(
    "layout",
    [lambda df: df, lambda df: df.coalesce(1), lambda df: df.select("key")],
    ids=["scattered", "in one partition", "exact copies"],
)
def test_salted_join_distributes_heavy_key_across_partitions(spark, layout):
    lookup_df = spark.range(6000).select(col("id").alias("key"))
    with overridden(spark, NO_BROADCAST | NO_COALESCING):
        joined_df = lookup_join(
            layout(skewed_rows(spark)), lookup_df, ["key"], heavy_rows=100
        )
        rows_per_task = Counter(
            row.task
            for row in joined_df.withColumn("task", spark_partition_id()).collect()
            if row.key == 0
        )
    assert max(rows_per_task.values()) <= rows_per_task.total() / 2


def test_first_per_key_applies_limit_before_shuffle(spark):
    plan = (
        first_per_key(skewed_rows(spark), ["key"], ["id"], 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("heavy_rows", [0, 15])
@pytest.mark.parametrize(
    ("operator", "table", "statement"),
    [
        (history.order_history, "profile_history", history_sql.NUMBERED_VERSIONS),
        (history.validity_periods, "profile_history", history_sql.VALIDITY_PERIODS),
        (history.field_changes, "profile_history", history_sql.FIELD_CHANGES),
    ],
    ids=["order", "periods", "changes"],
)
def test_sliced_windows_match_unsliced_windows(
    spark, awkward_data, operator, table, statement, heavy_rows
):
    expected_rows = awkward_data.sql(statement)
    assert_same_rows(
        operator(read_table(spark, awkward_data.path, table), heavy_rows).select(
            *expected_rows[0]
        ),
        expected_rows,
    )


@pytest.mark.parametrize("offsets_per_slice", [1, 7, 2**16])
def test_offset_audit_reads_each_message_once_for_any_slice_size(
    spark, awkward_data, offsets_per_slice
):
    messages_df = read_table(spark, awkward_data.path, "profile_messages")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    audit_df = quality.audit_offsets(
        messages_df.mapInArrow(count_rows, messages_df.schema), offsets_per_slice
    )
    assert_same_rows(audit_df, awkward_data.sql(quality_sql.OFFSET_AUDIT))
    assert rows_read.value == len(awkward_data["profile_messages"])


@pytest.fixture(scope="module")
def groups():
    """Return node groups forming a 150-edge chain, a star, a cycle and a random graph, with random node IDs."""
    rng = random.Random(5)
    node_ids = rng.sample(range(10_000), 600)
    edges = [[i, i + 1] for i in range(150)]
    edges += [[200, i] for i in range(201, 300)]
    edges += [[300 + i, 300 + (i + 1) % 9] for i in range(9)]
    edges += [rng.sample(range(400, 600), rng.choice([2, 2, 3])) for _ in range(90)]
    return [[node_ids[i] for i in edge] for edge in edges]


def get_adjacent_pairs(groups):
    adjacency = {}
    for group in groups:
        for node in group:
            adjacency.setdefault(node, set()).update(group)
    return adjacency


def create_groups_df(spark, groups):
    return make_df(
        spark,
        [{"members": group} for group in groups],
        build_struct(members=ArrayType(LONG)),
    )


def test_connected_components_handles_long_chains_and_hubs(spark, groups):
    adjacency = get_adjacent_pairs(groups)
    components = {node: expected.distances(adjacency, node) for node in adjacency}
    expected_rows = [
        {"node": node, "root": min(members), "size": len(members)}
        for node, members in components.items()
    ]
    assert_same_rows(
        connected_components(create_groups_df(spark, groups)), expected_rows
    )


def test_shortest_hop_distances_breaks_ties_by_smallest_origin(spark, groups):
    sources = {
        groups[0][0]: 9,
        groups[40][0]: 4,
        groups[100][0]: 5,
        groups[160][1]: 2,
        groups[-1][0]: 7,
        -1: 1,
    }
    nearest = {}
    for source, origin in sources.items():
        for node, hops in expected.distances(
            get_adjacent_pairs(groups), source
        ).items():
            nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    sources_df = make_df(
        spark,
        [{"node": node, "origin": origin} for node, origin in sources.items()],
        build_struct(node=LONG, origin=LONG),
    )
    expected_rows = [
        {"node": node, "hops": hops, "origin": origin}
        for node, (hops, origin) in nearest.items()
    ]
    assert_same_rows(
        shortest_hop_distances(create_groups_df(spark, groups), sources_df),
        expected_rows,
    )


@pytest.mark.parametrize("crowded_names", [1, 4, 1000])
def test_finds_all_near_duplicates_in_oversized_block(spark, crowded_names):
    rng = random.Random(2)

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", "😀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    base_names = [
        "a",
        "ab",
        "abab",
        "ada stone",
        "ada stanley",
        "aaaaaaaaaaaaaa",
        "maria de los angeles garcia",
    ]
    records = [
        {
            "ingest_id": i,
            "arrival_ts": START,
            **profile(
                email=f"{i}@example.com",
                name={"first": apply_random_edits(base_name), "last": None},
            ),
        }
        for i, base_name in enumerate(base_names * 40)
    ]
    pairs_df = near_duplicate_profiles(make_df(spark, records, ARCHIVE), crowded_names)
    assert_same_rows(pairs_df, expected.find_near_duplicates(records))


def create_accounts_df(spark, last_names):
    records = [
        {"ingest_id": i, "arrival_ts": START}
        | profile(
            email=f"{i}@example.com",
            name={"title": None, "first": "A", "last": last_name},
        )
        for i, last_name in enumerate(last_names)
    ]
    return make_df(spark, records, ARCHIVE)


def test_block_refinement_terminates_for_long_similar_names(spark):
    names = ["x" * 1500 + chr(0x4E00 + i) + "y" * 1500 for i in range(300)]
    pairs_df = near_duplicate_profiles(create_accounts_df(spark, names))
    assert pairs_df.groupBy("distance").count().collect() == [(1, 300 * 299 // 2)]


def test_edit_distance_is_exact_for_distant_edits_in_long_names(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("abé", k=150))]
    for _ in range(40):
        name = rng.choice(names)
        pos = rng.choice([0, 1, 75, 140, 149, 150])
        names.append(
            name[:pos] + rng.choice(["", "a", "é"]) + name[pos + rng.randint(0, 1) :]
        )
    archive_df = create_accounts_df(spark, names)
    assert_same_rows(
        near_duplicate_profiles(archive_df),
        expected.find_near_duplicates(collect_rows(archive_df)),
    )


def test_same_name_pairs_are_distributed_across_partitions(spark):
    pairs_df = near_duplicate_profiles(create_accounts_df(spark, ["Stone"] * 5000))
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5000 * 4999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_validity_periods_scans_history_twice_with_heavy_key(spark, awkward_data):
    periods_df = history.validity_periods(
        read_table(spark, awkward_data.path, "profile_history"), heavy_rows=15
    )
    assert (
        periods_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 2
    )
