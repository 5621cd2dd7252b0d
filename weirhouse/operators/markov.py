"""Absorption probabilities of a Markov chain defined by transition counts.

States are eliminated iteratively: transitions into a state are redirected to its successors, and
self-loops are dropped because they only delay absorption. This is Gaussian elimination using joins,
so it is exact even for cycles with a low exit probability. Each iteration eliminates an independent
set of states, lowest degree first, so a chain loses about a third of its states and stays sparse.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.joins import lookup_join
from weirhouse.sources.tables import inline_table
from weirhouse.storage import materialize, release_materialized


def compute_hitting_probabilities(transitions: DataFrame, goal: str) -> DataFrame:
    """Return the probability of eventually reaching `goal`, as `state, probability` rows.

    `transitions` has columns `source, target, moves`, with one row per pair of distinct states.
    States that cannot reach `goal` are omitted.
    """
    weight = F.col("moves").cast("double").alias("weight")
    edges = materialize(
        transitions.filter(F.col("source") != goal).select("source", "target", weight)
    )
    for seed in count():
        to_eliminate = materialize(_select_independent_states(edges, seed))
        if to_eliminate.isEmpty():
            break
        previous_edges = edges
        edges = materialize(_eliminate_states(edges, to_eliminate, goal))
        release_materialized(previous_edges, to_eliminate)
    probabilities = (
        _normalize_transitions(edges).filter(F.col("target") == goal).drop("target")
    )
    goal_df = inline_table(
        transitions.sparkSession, [(goal, 1.0)], "state string, probability double"
    )
    return goal_df.union(probabilities)


def _select_independent_states(edges: DataFrame, seed: int) -> DataFrame:
    """Return an independent set of states to eliminate, in a `source` column.

    Candidates have both incoming and outgoing transitions. A candidate is selected if it ranks
    before all adjacent candidates.
    """
    adjacency = edges.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (state, other, leaves)"
    )
    rank = F.struct(F.count("*"), F.xxhash64(F.lit(seed), "state"), "state")
    ranks = (
        adjacency.groupBy("state")
        .agg(
            rank.alias("rank"), (F.max("leaves") & ~F.min("leaves")).alias("is_passage")
        )
        .filter("is_passage")
        .select("state", "rank")
    )
    neighbour_ranks = (
        lookup_join(adjacency, ranks.toDF("other", "rank"), ["other"], "inner")
        .groupBy("state")
        .agg(F.min("rank").alias("rival"))
    )
    selected = ranks.join(neighbour_ranks, "state", "left").filter(
        "rival IS NULL OR rank < rival"
    )
    return selected.select(F.col("state").alias("source"))


def _eliminate_states(edges: DataFrame, states: DataFrame, goal: str) -> DataFrame:
    """Redirect edges into `states` to their successors. Merge non-goal sinks into a null state."""
    outgoing = _normalize_transitions(
        lookup_join(edges, states, ["source"], "left_semi")
    )
    non_sinks = edges.select(
        F.col("source").alias("target"), F.lit(True).alias("is_alive")
    ).distinct()
    target = F.col("target")
    return (
        lookup_join(edges, non_sinks, ["target"])
        .join(outgoing.toDF("target", "successor", "chance"), "target", "left")
        .groupBy(
            "source",
            F.when(F.col("chance").isNotNull(), F.col("successor"))
            .when(F.col("is_alive") | (target == goal), target)
            .alias("reached"),
        )
        .agg(F.sum(F.col("weight") * F.coalesce("chance", F.lit(1))))
        .toDF("source", "target", "weight")
        .filter(~target.eqNullSafe(F.col("source")) & (F.col("weight") > 0))
    )


def _normalize_transitions(edges: DataFrame) -> DataFrame:
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    joined = lookup_join(edges, totals, ["source"], "inner")
    return joined.select(
        "source", "target", (F.col("weight") / F.col("total")).alias("chance")
    )
