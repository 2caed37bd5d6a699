"""Tests comparing each operator with a naive reference implementation on random data skewed by a hot key."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations, permutations, product
from random import Random

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    hll_sketch_estimate,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from starloom.frames import create_dataframe
from starloom.operators.checks import (
    Check,
    QualityError,
    enforce_checks,
    reconcile_row_counts,
    run_checks,
)
from starloom.operators.components import connected_components
from starloom.operators.correlation import correlate_series
from starloom.operators.joins import dimension_join, salted_join, skew_join
from starloom.operators.near_match import join_within_distance
from starloom.operators.numbering import with_dense_ids
from starloom.operators.overlap import top_k_similar
from starloom.operators.page_rank import page_rank
from starloom.operators.ranking import exact_median, top_per_group
from starloom.operators.sizing import coalesce_for_write, repartition_if_small
from starloom.operators.sketches import sketch_per_key
from starloom.operators.slicing import MAX_BOUNDARIES, find_slice_boundaries
from starloom.operators.timeline import Timeline, with_rolling_stats
from starloom.operators.word_lists import match_terms
from tests.support import (
    assert_same_rows,
    count_written_rows,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def random():
    return Random(1)


@pytest.fixture(params=["spark", "as_if_large"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def shuffling(spark):
    """Return a session that forces shuffle joins, so partition IDs show how rows were distributed."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxSinglePartitionBytes", "0")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(as_if_large, random, how):
    def make_join_input(keys, value_col):
        return create_dataframe(
            as_if_large,
            [(key, random.randrange(3)) for key in keys],
            f"key string, {value_col} int",
        )

    left_df = make_join_input(
        ["both"] * 40
        + ["left"] * 60
        + ["lonely"] * 30
        + [None] * 30
        + ["right", "cold", "miss"],
        "a",
    )
    right_df = make_join_input(
        ["both"] * 30 + ["right"] * 70 + [None] * 20 + ["left", "cold", "cold"], "b"
    )
    assert_same_rows(
        collect_sorted_rows(salted_join(left_df, right_df, ["key"], how)),
        collect_sorted_rows(left_df.join(right_df, "key", how)),
    )


@pytest.mark.parametrize("input_tasks", [1, 32])
def test_salted_join_distributes_duplicate_hot_key_rows(shuffling, input_tasks):
    duplicates_df = shuffling.range(32_000, numPartitions=input_tasks).select(
        lit("hot").alias("key")
    )
    lookup_df = create_dataframe(shuffling, [("hot", 1)], "key string, value int")
    joined_df = salted_join(duplicates_df, lookup_df, ["key"], lane_rows=100)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 2


def test_salted_join_partitioning_is_deterministic_when_retry_reorders_rows(
    shuffling, random
):
    rows = [(key, n % 200) for n in range(600) for key in ("hot", str(n))]
    lookup_df = create_dataframe(shuffling, [("hot",)], "key string")

    def get_partition_assignments():
        single_partition_df = create_dataframe(
            shuffling, random.sample(rows, len(rows)), "key string, value int"
        ).coalesce(1)
        joined_df = salted_join(
            single_partition_df, lookup_df, ["key"], "left", lane_rows=50
        )
        return collect_sorted_rows(joined_df.withColumn("task", spark_partition_id()))

    first_attempt = get_partition_assignments()
    assert (
        len({partition_id for key, _, partition_id in first_attempt if key == "hot"})
        > 1
    )
    assert get_partition_assignments() == first_attempt


def test_skew_join_broadcasts_only_within_size_threshold(spark, as_if_large):
    for session, is_broadcast in ((spark, True), (as_if_large, False)):
        assert (
            "Broadcast"
            in get_physical_plan(skew_join(session.range(9), session.range(9), ["id"]))
        ) is is_broadcast
    with pytest.raises(ValueError, match="join type"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize("cut", ["balanced", "by_period"])
def test_timeline_equals_unsliced_window(as_if_large, random, cut):
    # Half of the hot key's rows share one timestamp, so slicing by period cannot split them.
    rows = [
        (
            random.choice("aaaab" + str(n)),
            random.choice([500, n]),
            n,
            random.randrange(99),
        )
        for n in range(900)
    ]
    df = create_dataframe(as_if_large, rows, "key string, at int, n int, value int")
    keys, order_cols = ["key"], ["at", "n"]
    if cut == "balanced":
        timeline = Timeline.balanced(df, keys, order_cols)
    else:
        timeline = Timeline.by_period(df, keys, order_cols, expr("at DIV 70"))
    sliced_df = (
        timeline.with_next("b", "n")
        .with_running_sum("c", "value")
        .with_running_max("d", "value")
        .frame()
    )
    lagged_df = (
        Timeline.linked(df, keys, order_cols).frame().selectExpr("n", "previous.n AS a")
    )
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    window_exprs = (lag("n"), lead("n"), F.sum("value"), F.max("value"))
    expected_df = df.select("n", *(column.over(window) for column in window_exprs))
    assert_same_rows(
        collect_sorted_rows(
            sliced_df.join(lagged_df, "n").selectExpr("n", "a", "b.n AS b", "c", "d")
        ),
        collect_sorted_rows(expected_df),
    )


def test_balanced_timeline_splits_tied_timestamps_into_small_slices(as_if_large):
    df = as_if_large.range(5000).selectExpr("'hot' AS key", "0 AS at", "id")
    slices_df = Timeline.balanced(df, ["key"], ["at", "id"]).rows.drop("id")
    assert max(Counter(slices_df.collect()).values()) < 50


def test_timeline_is_exact_with_max_slice_boundaries(as_if_large):
    df = as_if_large.range(3 * MAX_BOUNDARIES).selectExpr("'hot' AS key", "id")
    assert find_slice_boundaries(df, ["key"], ["id"]).most_per_key == MAX_BOUNDARIES
    running_count_df = (
        Timeline.balanced(df, ["key"], ["id"]).with_running_sum("place", lit(1)).frame()
    )
    assert running_count_df.filter("place = id + 1").count() == 3 * MAX_BOUNDARIES


def test_linked_timeline_deduplicates_early_to_avoid_skew(as_if_large):
    df = as_if_large.range(3000).selectExpr("'hot' AS key", "least(id, 2) AS at")
    lagged_df = Timeline.linked(df, ["key"], ["at"]).frame()
    assert collect_sorted_rows(lagged_df.selectExpr("at", "previous.at AS before")) == [
        (0, None),
        (1, 0),
        (2, 1),
    ]
    assert find_slice_boundaries(df, ["key"], ["at"]).saw_copies


def test_page_rank_handles_hub_exceeding_per_task_edge_limit(as_if_large):
    edges = [
        (None, 99, 1),
        *((0, leaf, leaf) for leaf in range(1, 41)),
        *((leaf, 0, 1) for leaf in range(1, 21)),
    ]
    nodes = [*range(41), 99]
    weights = np.zeros((100, 100))
    for source, target, weight in edges[1:]:
        weights[source, target] = weight
    weights = weights[np.ix_(nodes, nodes)]
    weights[~weights.any(axis=1)] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.4 / len(nodes) + 0.6 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranked_df = page_rank(
        create_dataframe(as_if_large, edges, "source int, target int, weight int"),
        7,
        0.6,
    )
    assert_same_rows(
        collect_sorted_rows(ranked_df), zip(nodes, scores.tolist(), strict=True)
    )


def test_sketches_are_merged_across_batches_of_tasks(spark, monkeypatch):
    monkeypatch.setattr("starloom.operators.sketches.TASKS_PER_MERGE", 3)
    df = spark.range(1000, numPartitions=10).selectExpr(
        "int(id > 0) AS key", "id DIV 10 AS value"
    )
    merged_df = sketch_per_key(
        df, ["key"], "hll_sketch_agg(value)", "hll_union_agg(sketch)"
    )
    assert collect_sorted_rows(
        merged_df.select("key", "row_count", hll_sketch_estimate("sketch"))
    ) == [(0, 1, 1), (1, 999, 100)]


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    tiny_df, small_df, large_df = (
        repartition_if_small(spark.range(row_count, numPartitions=1))
        for row_count in (10, 10**6, 10**13)
    )
    assert [
        "Exchange" in get_physical_plan(df) for df in (tiny_df, small_df, large_df)
    ] == [False, True, False]


def test_output_file_count_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    # Each spark.range row is 8 bytes, so these inputs are 1, 200 and 8,000 MB per core.
    known_size_dfs = [
        spark.range(cores * megabytes * 2**17, numPartitions=10 * cores)
        for megabytes in (1, 200, 8000)
    ]
    unknown_size_df = spark.sparkContext.parallelize([(1,)], 10 * cores).toDF(
        "id bigint"
    )
    file_counts = [
        coalesce_for_write(df).rdd.getNumPartitions()
        for df in (*known_size_dfs, unknown_size_df)
    ]
    assert file_counts == [cores, 4 * cores, 10 * cores, 10 * cores]


def test_rolling_mean_excludes_window_lower_bound(spark, random):
    values = {
        ts: random.choice([1e-4, 3.0, 1e12]) for ts in random.sample(range(-60, 60), 70)
    }
    df = create_dataframe(
        spark,
        [("a", *item) for item in values.items()],
        "key string, clock bigint, value double",
    )
    windows = {
        ts: [value for other_ts, value in values.items() if ts - 10 < other_ts <= ts]
        for ts in values
    }
    rolling_df = with_rolling_stats(df, ["key"], "clock", 10, "value", "span")
    expected = [
        (ts, statistics.fmean(window), len(window)) for ts, window in windows.items()
    ]
    assert_same_rows(collect_sorted_rows(rolling_df, "clock", "span.*"), expected)


def test_exact_median(session, random):
    groups = {
        size: [float(random.randrange(40)) for _ in range(size)]
        for size in (1, 2, 3, 4, 200, 201)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_dataframe(session, rows, "key int, value double"), ["key"], "value"
    )
    assert_same_rows(
        collect_sorted_rows(medians_df),
        [(key, statistics.median(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group(spark, k):
    top_df = top_per_group(
        spark.range(90_000).selectExpr("least(id, 2) AS key", "id"),
        ["key"],
        [desc("id")],
        k,
        "rank",
    )
    assert_same_rows(
        collect_sorted_rows(top_df),
        [(0, 0, 1), (1, 1, 1), *((2, 90_000 - rank, rank) for rank in range(1, k + 1))],
    )


def test_dense_ids_follow_sort_order_and_are_unique_for_duplicates(spark):
    df = (
        spark.range(3000, numPartitions=7)
        .selectExpr("id DIV 3 AS value")
        .repartitionByRange(5, "value")
    )
    numbered_df = with_dense_ids(df.sortWithinPartitions("value"), "n", start=10)
    assert collect_sorted_rows(numbered_df, "n", "value") == [
        (10 + n, n // 3) for n in range(3000)
    ]
    assert "Window" not in get_physical_plan(numbered_df)


def test_dense_ids_have_no_gaps_after_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("stopped by the test")

    df = spark.range(30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert collect_sorted_rows(with_dense_ids(df, "n")) == [
        (n, n) for n in range(30_000)
    ]


def test_connected_components_follow_long_chains(session, random):
    chain = random.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000 + leaf, 2000) for leaf in range(50)),
        (3000, 3000),
        (1000, 2000),
    ]
    roots_df = connected_components(create_dataframe(session, edges, "a int, b int"))
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 1000) for node in [*range(1001, 1050), 2000]),
    ]
    assert_same_rows(collect_sorted_rows(roots_df), expected)


def test_dimension_join_scans_facts_eagerly_only_on_key_fan_out(as_if_large):
    unreadable_df = as_if_large.range(9).selectExpr(
        "if(id < 0, id, raise_error('read too early')) AS key"
    )
    dimension_join(
        unreadable_df, as_if_large.range(500).selectExpr("id AS key"), ["key"]
    )
    duplicate_keys_df = as_if_large.range(500).selectExpr("id % 2 AS key")
    assert (
        dimension_join(
            as_if_large.range(3).selectExpr("id AS key"),
            duplicate_keys_df,
            ["key"],
            "left",
        ).count()
        == 501
    )


def _brute_force_top_three_similar(memberships):
    groups_by_item = defaultdict(set)
    for item, group in memberships:
        groups_by_item[item].add(group)
    candidates_by_item = defaultdict(list)
    for a, b in permutations(groups_by_item, 2):
        if (shared_count := len(groups_by_item[a] & groups_by_item[b])) >= 2:
            candidates_by_item[a].append(
                (
                    -shared_count / len(groups_by_item[a] | groups_by_item[b]),
                    b,
                    shared_count,
                )
            )
    return [
        (a, rank, b, shared_count, -neg_jaccard)
        for a, candidates in candidates_by_item.items()
        for rank, (neg_jaccard, b, shared_count) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]


@pytest.mark.parametrize(
    ("small_group", "bitmap_groups"), [(1, 1024), (5, 2), (12, 1024), (100, 1024)]
)
def test_top_k_similar_is_exact_across_group_size_thresholds(
    spark, random, monkeypatch, small_group, bitmap_groups
):
    monkeypatch.setattr("starloom.operators.overlap.MAX_BITMAP_GROUPS", bitmap_groups)
    items = [f"item {number}" for number in range(70)]
    sizes = [70, 66, 40, 14, 13, *random.choices(range(1, 9), k=25)]
    memberships = [
        (item, group)
        for group, size in enumerate(sizes)
        for item in random.sample(items[: max(size, 35)], size)
    ]
    result_df = top_k_similar(
        create_dataframe(spark, memberships * 2, "item string, group int"),
        3,
        small_group,
    )
    assert_same_rows(
        collect_sorted_rows(result_df), _brute_force_top_three_similar(memberships)
    )


def test_top_k_similar_does_not_materialise_all_pairs_for_many_large_groups(
    spark, random, monkeypatch
):
    memberships = [
        (f"item {item}", group)
        for item in range(400)
        for group in range(70)
        if random.random() < 0.5
    ]
    written_row_counts = count_written_rows(monkeypatch)
    result_df = top_k_similar(
        create_dataframe(spark, memberships, "item string, group int"), 3
    )
    assert_same_rows(
        collect_sorted_rows(result_df), _brute_force_top_three_similar(memberships)
    )
    assert max(written_row_counts) <= len(memberships)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_distance(
    spark, random, max_distance
):
    texts = {
        "".join(random.choices("ab é😀", k=random.randrange(9))) for _ in range(400)
    }
    probes_df = create_dataframe(
        spark,
        [(0, text) for text in texts] + [(1, "ab"), (0, None)],
        "block int, probe string",
    )
    entries_df = create_dataframe(
        spark, [(0, text) for text in texts], "block int, entry string"
    )
    result_df = join_within_distance(
        probes_df, entries_df, "block", "probe", "entry", max_distance
    ).distinct()
    pair_distances = ((a, b, _edit_distance(a, b)) for a, b in product(texts, texts))
    assert_same_rows(
        collect_sorted_rows(result_df, "probe", "entry", "distance"),
        [pair for pair in pair_distances if pair[2] <= max_distance],
    )


@pytest.mark.parametrize("series_per_block", [4, 100])
def test_correlations_use_common_days_only(spark, random, series_per_block):
    series = {
        name: {day: random.random() for day in random.sample(range(20), 10)}
        for name in "abcdefghijé～😀"
    }
    series["steady"] = dict.fromkeys(range(20), 0.1) | {99: 0.5}
    expected = []
    for a, b in combinations(sorted(series), 2):
        if len(common_days := series[a].keys() & series[b].keys()) >= 5:
            x, y = ([series[name][day] for day in common_days] for name in (a, b))
            expected.append(
                (
                    a,
                    b,
                    len(common_days),
                    None if "steady" in (a, b) else float(np.corrcoef(x, y)[0, 1]),
                )
            )
    points = [
        (name, *point) for name, values in series.items() for point in values.items()
    ]
    result_df = correlate_series(
        create_dataframe(spark, points, "series string, day int, value double"),
        5,
        series_per_block,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_terms_are_found_at_the_end_of_long_texts(session):
    texts_df = create_dataframe(
        session,
        [(1, "x" * 100_000 + "Token Market"), (2, ""), (3, None)],
        "id int, text string",
    )
    terms_df = create_dataframe(
        session,
        [(1, "token"), (2, ""), (3, "TOKEN market"), (4, "tokens")],
        "term_no bigint, term string",
    )
    assert collect_sorted_rows(match_terms(texts_df, terms_df, "id")) == [
        (1, "TOKEN market", "token", 3),
        (2, "", "", 1),
    ]


def test_checks_report_all_results_and_raise_on_first_failure(spark):
    tables = {"users": create_dataframe(spark, [(1,), (None,)], "id int")}
    checks = [
        Check(
            "size",
            "WITH u AS (SELECT * FROM users) SELECT count(*) FROM u WHERE '{}' <> '';",
            2,
        ),
        Check.no_nulls("users", "id"),
        Check("no answer", "SELECT max(id) FROM users WHERE id > 5"),
    ]
    report_df = run_checks(spark, tables, checks)
    assert collect_sorted_rows(
        report_df, "check_no", "actual", "passed", "stops_run"
    ) == [
        (1, 2, True, False),
        (2, 1, False, True),
        (3, None, False, False),
    ]
    with pytest.raises(QualityError, match=r"users\.id\) expected 0, found 1"):
        enforce_checks(report_df.collect())
    enforce_checks(run_checks(spark, tables, checks[:1]).collect())
    assert not spark.catalog.tableExists("users")


def test_row_count_reconciliation_fails_on_missing_rows(spark):
    with pytest.raises(QualityError):
        reconcile_row_counts(spark.range(5), spark.range(3), spark.range(1))
