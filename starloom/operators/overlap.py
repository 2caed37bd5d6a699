"""Exact nearest neighbours by Jaccard similarity, without materializing all pairs in large groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from starloom.operators.joins import salted_join, skew_join
from starloom.operators.numbering import with_unique_ids
from starloom.operators.ranking import top_per_group
from starloom.steps import run_concurrently
from starloom.storage.scratch import materialize

MIN_SHARED = 2
# Maximum number of large groups encoded in each item's membership bitmap. This bounds the row size.
MAX_BITMAP_GROUPS = 1024

# Leave two bits of each 64-bit word unused so arithmetic on it can't overflow.
_WORD_BITS = 62
_ROWS_PER_SALT = 2000


def top_k_similar(
    memberships: DataFrame, k: int, small_group_limit: int = 128
) -> DataFrame:
    """Find each ``item``'s ``k`` nearest neighbours by ``group`` membership, among items sharing at least two groups.

    Returns item, rank, other, shared and jaccard; ties go to the item that sorts first. Groups of at most
    ``small_group_limit`` items are counted pairwise, at a bounded cost per row. The largest of the remaining groups
    are searched with ``_BitmapIndex``.
    """
    deduplicated = materialize(memberships.select("item", "group").distinct())
    item_sizes = (
        deduplicated.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= MIN_SHARED)
    )
    group_sizes = deduplicated.groupBy("group").agg(F.count("*").alias("crowd"))
    items, large_groups = run_concurrently(
        memberships.sparkSession,
        # Ids follow item order, so they break ties the same way and are cheaper to shuffle.
        lambda: materialize(with_unique_ids(item_sizes.orderBy("item"), "id")),
        lambda: materialize(group_sizes.filter(col("crowd") > small_group_limit)),
    )
    members = skew_join(deduplicated, items, ["item"]).drop("item")

    if num_large_groups := large_groups.count():
        bitmap_index = _BitmapIndex(
            members, large_groups, min(num_large_groups, MAX_BITMAP_GROUPS)
        )
        pairs = _pairs_in_small_groups(
            skew_join(members, large_groups, ["group"], "left_anti")
        )
        if num_large_groups > MAX_BITMAP_GROUPS:
            unindexed = large_groups.join(bitmap_index.bits, "group", "left_anti")
            pairs = pairs.union(
                _pairs_in_large_groups(
                    materialize(skew_join(members, unindexed, ["group"], "left_semi"))
                )
            )
        top_k = bitmap_index.best(_count_shared_groups(pairs), k)
    else:
        top_k = _top_k_per_item(
            _symmetric_scores(_count_shared_groups(_pairs_in_small_groups(members))), k
        )
    with_items = skew_join(
        top_k, items.selectExpr("id AS other_id", "item AS other"), ["other_id"]
    ).join(items, "id")
    return with_items.select("item", "rank", "other", "shared", "jaccard")


def _pairs_in_small_groups(members: DataFrame) -> DataFrame:
    """Return item pairs ``a < b`` with the sum of their set sizes (``sizes``), one row per shared group."""
    groups = members.groupBy("group").agg(
        sort_array(collect_list(struct("id", "size"))).alias("members")
    )
    return (
        groups.select("members", posexplode("members").alias("place", "one"))
        .selectExpr("one", "explode(slice(members, place + 2, size(members))) AS other")
        .selectExpr("one.id AS a", "other.id AS b", "one.size + other.size AS sizes")
    )


def _pairs_in_large_groups(members: DataFrame) -> DataFrame:
    """Like ``_pairs_in_small_groups``, but use a salted self-join for groups too large to collect into one row."""
    other_members = members.selectExpr("group", "id AS b", "size AS other_size")
    joined = salted_join(members, other_members, ["group"], lane_rows=_ROWS_PER_SALT)
    return joined.filter("id < b").selectExpr(
        "id AS a", "b", "size + other_size AS sizes"
    )


def _count_shared_groups(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b", "sizes").agg(F.count("*").alias("shared"))


def _symmetric_scores(pairs: DataFrame) -> DataFrame:
    scored = pairs.filter(col("shared") >= MIN_SHARED).withColumn(
        "jaccard", expr("shared / (sizes - shared)")
    )
    return scored.selectExpr(
        "stack(2, a, b, b, a) AS (id, other_id)", "shared", "jaccard"
    )


def _top_k_per_item(scored: DataFrame, k: int) -> DataFrame:
    return materialize(
        top_per_group(scored, ["id"], [desc("jaccard"), "other_id"], k, "rank")
    )


class _BitmapIndex:
    """Per-item membership bitmaps for the largest groups, with bits ordered by ascending group size.

    Pairs that share only indexed groups are found by prefix filtering. A few seed candidates give each item a lower
    bound on its ``k``-th highest similarity. Any better candidate must then share one of the item's first few set
    bits. Each pair is scored only at its first shared bit, with the overlap computed directly from the bitmaps.
    """

    def __init__(self, members: DataFrame, large: DataFrame, count: int):
        largest = large.orderBy(desc("crowd"), "group").limit(count)
        sorted_groups = largest.agg(
            sort_array(collect_list(struct("crowd", "group"))).alias("groups")
        )
        self.bits = materialize(
            sorted_groups.select(posexplode("groups.group").alias("bit", "group"))
        )
        self.words = [
            f"word_{start // _WORD_BITS}" for start in range(0, count, _WORD_BITS)
        ]
        word_exprs = (
            expr(
                f"bit_or(if(bit DIV {_WORD_BITS} = {index}, shiftleft(1L, bit % {_WORD_BITS}), 0L)) AS {word}"
            )
            for index, word in enumerate(self.words)
        )
        bits_by_item = members.join(broadcast(self.bits), "group").groupBy("id", "size")
        self.items = materialize(
            bits_by_item.agg(sort_array(collect_list("bit")).alias("bits"), *word_exprs)
        )
        self.common = [f"({word} & other_{word})" for word in self.words]
        self.overlap = " + ".join(
            f"bit_count({shared_bits})" for shared_bits in self.common
        )

    def best(self, pair_counts: DataFrame, k: int) -> DataFrame:
        """Return each item's top ``k`` neighbours, given the ``pair_counts`` from all unindexed groups."""
        with_left_bitmap = skew_join(
            materialize(pair_counts),
            self.items.selectExpr("id AS a", *self.words),
            ["a"],
            "left",
        )
        with_bitmaps = skew_join(
            with_left_bitmap,
            self._as_others(self.items).withColumnRenamed("other_id", "b"),
            ["b"],
            "left",
        )
        known_scores = _symmetric_scores(
            with_bitmaps.withColumn(
                "shared", expr(f"shared + coalesce({self.overlap}, 0)")
            )
        )

        # Among items with the same bitmap, those in the fewest groups have the smallest unions and so score highest.
        queries = self.items.filter(size("bits") >= MIN_SHARED)
        smallest_per_bitmap = top_per_group(
            queries, self.words, ["size", "id"], k + 1, "rank"
        )
        candidates = materialize(
            self._as_others(
                smallest_per_bitmap,
                "explode(bits) AS bit",
                "size(bits) / size AS purity",
            )
        )
        seeds = top_per_group(
            candidates, ["bit"], [desc("purity"), "other_id"], 8 * k, "rank"
        )
        initial_top_k = self._merged(
            known_scores, self._search(queries.withColumn("probes", lit(1)), seeds), k
        )

        lower_bounds = initial_top_k.filter(col("rank") == k).selectExpr(
            "id", "jaccard AS bound"
        )
        min_overlap = f"greatest({MIN_SHARED}, ceil(bound * size - 1e-6))"
        with_bounds = queries.join(lower_bounds, "id", "left").fillna(0.0, "bound")
        matches = self._search(
            with_bounds.withColumn(
                "probes", expr(f"int(size(bits) - {min_overlap} + 1)")
            ),
            candidates,
        )
        return self._merged(initial_top_k, matches.filter("jaccard >= bound"), k)

    def _as_others(self, items: DataFrame, *extra_exprs: str) -> DataFrame:
        return items.selectExpr(
            *(f"{name} AS other_{name}" for name in ("id", "size", *self.words)),
            *extra_exprs,
        )

    def _search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Score the candidates whose first shared bit is among the query item's first ``probes`` set bits."""
        first_shared_bit_cases = " ".join(
            f"WHEN {shared_bits} <> 0 THEN {index * _WORD_BITS} + bit_count({shared_bits} ^ ({shared_bits} - 1)) - 1"
            for index, shared_bits in enumerate(self.common)
        )
        probes = (
            queries.filter("probes > 0")
            .withColumn("bit", expr("explode(slice(bits, 1, probes))"))
            .drop("bits")
        )
        return (
            salted_join(probes, candidates, ["bit"], lane_rows=_ROWS_PER_SALT)
            .filter(f"id <> other_id AND bit = CASE {first_shared_bit_cases} END")
            .withColumn("shared", expr(self.overlap).cast("bigint"))
            .filter(col("shared") >= MIN_SHARED)
            .withColumn("jaccard", expr("shared / (size + other_size - shared)"))
        )

    @staticmethod
    def _merged(known_scores: DataFrame, matches: DataFrame, k: int) -> DataFrame:
        """Merge known scores with search matches and keep the top ``k`` per item.

        The search undercounts pairs that also share unindexed groups, but ``known_scores`` already covers those.
        """
        columns = ["id", "other_id", "shared", "jaccard"]
        pairs = (
            known_scores.select(*columns)
            .union(_top_k_per_item(matches.select(*columns), k).drop("rank"))
            .groupBy("id", "other_id")
        )
        return _top_k_per_item(
            pairs.agg(
                F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard")
            ),
            k,
        )
