"""Success probabilities of an absorbing Markov chain built from observed transitions.

A chain is defined by two tables. `states` has, per `state`, the number of `visits` and the number of those directly
followed by success, `successes`. `moves` has, per `state` and `next_state`, the transition count `moves`. All
remaining visits ended in failure. Because every observed walk terminates, the solution is unique.

The probabilities satisfy x = won + P x, where `won` is the one-step success probability and P is the transition
matrix. Restarted GMRES solves this on Spark with one pass over the transitions per iteration. A bot looping over
pages that only it visits adds just a few iterations, however long it loops. Inner products are weighted by state
visits, which makes the system positive definite, so every restart cycle reduces the residual.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    count,
    expr,
    lit,
    zip_with,
)

from shoptrail.operators.skew import HotKeys, salted_join
from shoptrail.sources.scratch import materialize, materialize_with_cleanup

logger = logging.getLogger(__name__)

# Convergence threshold for the root mean square residual over all visits.
TOLERANCE = 1e-14

# Maximum GMRES iterations before restarting from the current solution. Bounds the basis stored per state.
RESTART_STEPS = 60

_NEGLIGIBLE_PROBABILITY = 1e-18


def success_probabilities(
    states: DataFrame, moves: DataFrame, restart_steps: int = RESTART_STEPS
) -> DataFrame:
    """Compute the `probability` of success from each `state`, exactly 0 where success is unreachable."""

    def compute_probabilities() -> DataFrame:
        nodes, edges = _build_indexed_graph(states, moves)
        shortcuts = _compress_linear_paths(nodes, edges)
        solution = _solve(*_contract_graph(nodes, edges, shortcuts), restart_steps)
        resolved_shortcuts = salted_join(
            shortcuts, solution.withColumnRenamed("id", "target"), ["target"], "left"
        )
        solution = solution.union(
            resolved_shortcuts.selectExpr("id", "won + share * zeroifnull(chance)")
        )
        return nodes.join(solution, "id").selectExpr(
            "state", "least(greatest(chance, 0), 1) AS probability"
        )

    return materialize_with_cleanup(states.sparkSession, compute_probabilities)


def _build_indexed_graph(
    states: DataFrame, moves: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the node and edge tables of the chain, keyed by numeric `id`.

    Nodes have a `weight` and a one-step success probability, `won`. Edges have a `target` and a transition
    probability, `share`. Self-loops are dropped because they only delay the outcome.
    """
    self_loops = moves.filter("state = next_state").select(
        "state", col("moves").alias("stays")
    )
    weighted = states.join(self_loops, "state", "left").withColumn(
        "weight", expr("double(visits - zeroifnull(stays))")
    )
    nodes = materialize(
        weighted.selectExpr(
            "state",
            "monotonically_increasing_id() AS id",
            "weight",
            "successes / weight AS won",
        )
    )
    targets = nodes.selectExpr("state AS next_state", "id AS target")
    with_target = salted_join(
        moves.filter("state != next_state"), targets, ["next_state"]
    )
    edges = (
        HotKeys.of(moves, ["state"])
        .join(with_target, nodes)
        .selectExpr("id", "target", "moves / weight AS share")
    )
    return nodes, materialize(edges)


def _compress_linear_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute a shortcut from each node with one outgoing edge to the end of its linear path, `target`.

    `won` is the probability of success along the path, and `share` is the probability of reaching `target`.
    A crawler's path of a million pages would otherwise take a million solver iterations. Each pass of pointer
    jumping doubles the distance skipped.
    """
    out_degrees = (
        edges.groupBy("id")
        .agg(count("*"), F.max("target"), F.max("share"))
        .toDF("id", "ways", "target", "share")
    )
    shortcuts = materialize(
        out_degrees.filter("ways = 1")
        .join(nodes, "id")
        .select("id", "won", "target", "share")
    )
    while True:
        next_hops = shortcuts.selectExpr(
            "id AS target", "struct(won, target, share) AS beyond"
        )
        observation = Observation()
        extended = (
            salted_join(shortcuts, next_hops, ["target"], "left")
            .observe(observation, count("beyond").alias("nodes"))
            .selectExpr(
                "id",
                "won + share * zeroifnull(beyond.won) AS won",
                "nvl2(beyond, beyond.target, target) AS target",
                "share * coalesce(beyond.share, 1) AS share",
            )
        )
        # Terminate a cyclic path when it returns to its start node or its probability becomes negligible.
        stop_condition = f"target <=> id OR share < {_NEGLIGIBLE_PROBABILITY}"
        shortcuts = materialize(
            extended.selectExpr(
                "id",
                "if(target <=> id, won / (1 - share), won) AS won",
                f"if({stop_condition}, NULL, target) AS target",
                f"if({stop_condition}, 0, share) AS share",
            )
        )
        if shortcuts.isEmpty() or not observation.get["nodes"]:
            return shortcuts


def _contract_graph(
    nodes: DataFrame, edges: DataFrame, shortcuts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove the nodes that have a shortcut, and reroute their incoming edges through it."""
    retained_edges = salted_join(edges, shortcuts.select("id"), ["id"], "left_anti")
    next_hops = shortcuts.selectExpr(
        "id AS target", "struct(won, target, share) AS beyond"
    )
    rerouted = materialize(
        HotKeys.of(edges, ["target"])
        .join(retained_edges, next_hops, "left")
        .selectExpr(
            "id",
            "share * zeroifnull(beyond.won) AS won",
            "nvl2(beyond, beyond.target, target) AS target",
            "share * coalesce(beyond.share, 1) AS share",
        )
    )
    retained_nodes = nodes.join(shortcuts, "id", "left_anti").select(
        "id", "weight", "won"
    )
    contracted_nodes = (
        retained_nodes.union(rerouted.selectExpr("id", "0D", "won"))
        .groupBy("id")
        .sum("weight", "won")
        .toDF(*retained_nodes.columns)
    )
    return materialize(contracted_nodes), rerouted.filter("target IS NOT NULL").drop(
        "won"
    )


def _linear_combination(coefficients: np.ndarray) -> Column:
    """Return the weighted sum of each node's `basis` values."""
    terms = zip_with(
        "basis", lit(coefficients), lambda value, coefficient: value * coefficient
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


class _GmresSolver:
    """Distributed GMRES that stores each node's Krylov basis entries in its row. Only inner products are collected.

    A node that cannot reach success is exactly zero in every basis vector, and therefore in the result.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame) -> None:
        self.edges = edges
        self.popular = HotKeys.of(edges, ["target"])
        self.goal = (
            TOLERANCE * nodes.selectExpr("sqrt(zeroifnull(sum(weight)))").first()[0]
        )
        self.residual = np.inf if self.goal else 0.0

    def _with_image(self, df: DataFrame, vector: Column) -> DataFrame:
        """Set `image` to the product of the transition matrix and `vector`."""
        edge_values = self.popular.join(
            self.edges, df.select(col("id").alias("target"), vector.alias("value"))
        )
        images = edge_values.groupBy("id").agg(expr("sum(share * value) AS image"))
        return df.drop("image").join(images, "id", "left").fillna(0, ["image"])

    def _extended(
        self, df: DataFrame, projection: np.ndarray
    ) -> tuple[DataFrame, np.ndarray]:
        """Run one Arnoldi step: append `image` minus its `projection` to the basis, and compute that vector's image.

        Also returns the inner products of the basis with the new vector and with its image.
        """
        new_index = len(projection)
        observation = Observation()
        df = df.withColumn(
            "basis",
            array_append("basis", col("image") - _linear_combination(projection)),
        )
        inner_products = (
            f"sum(weight * basis[{i}] * {vector})"
            for vector in (f"basis[{new_index}]", "image")
            for i in range(new_index + 1)
        )
        df = self._with_image(df, col("basis")[new_index])
        df = materialize(
            df.observe(observation, expr(f"array({', '.join(inner_products)}) AS sums"))
        )
        return df, np.reshape(observation.get["sums"], (2, -1))

    def cycle(self, nodes: DataFrame, max_steps: int) -> DataFrame:
        """Run one restart cycle of up to `max_steps` iterations, updating each node's `chance` and `self.residual`."""
        df = self._with_image(nodes, col("chance"))
        df = materialize(
            df.withColumns(
                {"image": expr("won + image - chance"), "basis": lit(np.empty(0))}
            )
        )
        gram = np.zeros((max_steps + 1, max_steps + 1))
        hessenberg = np.eye(max_steps + 1, k=-1)
        projection = np.empty(0)
        for size in range(1, max_steps + 2):
            df, (basis_products, image_products) = self._extended(df, projection)
            gram[size - 1, :size] = gram[:size, size - 1] = basis_products
            # The basis is orthogonal but not normalized, so the projected systems are scaled by its norms.
            norms = np.sqrt(gram.diagonal()[:size])
            system = (
                (np.eye(size, size - 1) - hessenberg[:size, : size - 1])
                * norms[:, None]
                / norms[:-1]
            )
            q, r = np.linalg.qr(system, mode="complete")
            self.residual = abs(norms[0] * q[0, -1])
            if self.residual <= self.goal:
                break
            projection = np.linalg.solve(
                gram[:size, :size] / np.outer(norms, norms), image_products / norms
            )
            hessenberg[:size, size - 1] = projection = projection / norms
        logger.info(
            "%d steps leave a residual of %.1e, where %.1e is wanted",
            size - 1,
            self.residual,
            self.goal,
        )
        coefficients = np.linalg.solve(r[:-1], norms[0] * q[0, :-1]) / norms[:-1]
        return df.withColumn(
            "chance", col("chance") + _linear_combination(np.append(coefficients, 0))
        ).select(nodes.columns)


def _solve(nodes: DataFrame, edges: DataFrame, restart_steps: int) -> DataFrame:
    solver, nodes = _GmresSolver(nodes, edges), nodes.withColumn("chance", col("won"))
    while solver.residual > solver.goal:
        nodes = materialize_with_cleanup(
            nodes.sparkSession,
            lambda initial=nodes: solver.cycle(initial, restart_steps),
        )
    return nodes.select("id", "chance")
