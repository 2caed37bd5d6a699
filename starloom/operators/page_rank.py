"""Weighted PageRank as a chain of joins, with no global aggregation between iterations.

In each iteration, the rank mass that doesn't flow along edges is redistributed uniformly across all nodes. This
teleport score requires a sum over the whole graph, but the final scores are linear in it. The joins therefore only
propagate an initial mass of 1 per node, and ``reach_<n>`` is the mass at a node after ``n`` steps. Teleport scores
are computed afterwards from each step's total reach, and a node's score is the sum of its reaches weighted by them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, pmod, struct

from starloom import settings
from starloom.frames import union_all
from starloom.operators.joins import skew_join
from starloom.operators.numbering import with_unique_ids
from starloom.storage.scratch import materialize

_CHECKPOINT_INTERVAL = 5
# Bounds the row size: each salt bucket's adjacency list is one row, and readers load thousands of rows per batch.
_MAX_EDGES_PER_SALT = 2000


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``score`` of each ``node`` after a fixed number of iterations over (source, target, weight) edges.

    An edge with a null source only declares its target node. Scores are initialized uniformly and always sum to 1.
    """
    nodes = _index_nodes(edges)
    adjacency = _build_adjacency_lists(edges, nodes, damping)
    reach_cols = [f"reach_{step}" for step in range(iterations + 1)]
    checkpoints = [nodes.selectExpr("id", "lanes", f"1D AS {reach_cols[0]}")]
    for start in range(0, iterations, _CHECKPOINT_INTERVAL):
        checkpoints.append(
            _propagate_scores(
                checkpoints[-1],
                adjacency,
                reach_cols[start : start + _CHECKPOINT_INTERVAL + 1],
            )
        )

    reach_df = union_all(checkpoints)
    teleport_scores = _teleport_scores(reach_df.agg(*map(F.sum, reach_cols)).first())
    score = sum(
        F.sum(name) * weight
        for name, weight in zip(reach_cols, reversed(teleport_scores), strict=True)
    )
    return (
        reach_df.groupBy("id")
        .agg(score.alias("score"))
        .join(nodes, "id")
        .select("node", "score")
    )


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a compact ``id``, its ``total`` outgoing weight and its salt count (``lanes``)."""
    endpoints = edges.selectExpr(
        "stack(2, source, double(weight), target, double(NULL)) AS (node, weight)"
    )
    edges_per_salt = min(
        settings.rows_per_task(edges.sparkSession), _MAX_EDGES_PER_SALT
    )
    salt_count = expr(f"int(count(weight) DIV {edges_per_salt}) + 1 AS lanes")
    nodes = (
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("weight").alias("total"), salt_count)
    )
    return materialize(with_unique_ids(nodes, "id"))


def _build_adjacency_lists(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Build an adjacency list of (``target``, ``share``) for each ``id`` and salt (``lane``).

    ``share`` is the damped transition probability. Salting bounds the list size for high-degree nodes.
    Each node also gets a self-loop with a null share, which carries its earlier reach values forward.
    """
    with_target_ids = skew_join(
        edges, nodes.selectExpr("node AS target", "id AS target_id"), ["target"]
    )
    transitions = skew_join(
        with_target_ids, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select(
        "id",
        pmod(F.hash("target_id"), col("lanes")).alias("lane"),
        col("target_id").alias("target"),
        (col("weight") / col("total") * damping).alias("share"),
    )
    all_edges = union_all(
        [transitions, nodes.selectExpr("id", "0 AS lane", "id AS target")]
    )
    return materialize(
        all_edges.groupBy("id", "lane").agg(
            collect_list(struct("target", "share")).alias("routes")
        )
    )


def _propagate_scores(
    reach_df: DataFrame, adjacency: DataFrame, reach_cols: Sequence[str]
) -> DataFrame:
    """Compute and materialize the ``reach_cols`` after the first. All steps reuse one shuffle of ``adjacency``."""
    for step in range(1, len(reach_cols)):
        salted = reach_df.withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
        contributions = salted.join(adjacency, ["id", "lane"]).select(
            "*", inline("routes")
        )
        carried_exprs = (
            f"max(if(share IS NULL, {name}, NULL)) AS {name}"
            for name in ("lanes", *reach_cols[1:step])
        )
        reach_expr = (
            f"coalesce(sum({reach_cols[step - 1]} * share), 0) AS {reach_cols[step]}"
        )
        reach_df = contributions.groupBy(col("target").alias("id")).agg(
            *map(expr, (*carried_exprs, reach_expr))
        )
    return materialize(reach_df)


def _teleport_scores(reach_totals: Sequence[float | None]) -> list[float]:
    """Return the uniform score added to every node initially and in each iteration, so that scores sum to 1."""
    node_count, *step_totals = (total or 0.0 for total in reach_totals)
    scores = []
    for _ in reach_totals:
        propagated_mass = sum(
            score * total
            for score, total in zip(reversed(scores), step_totals, strict=False)
        )
        scores.append((1 - propagated_mass) / max(node_count, 1))
    return scores
