"""PageRank over the stored pages, to decide which to fetch again first.

The ranks are proportional to the solution of ``score = 1 + passed_on(score)``, in which pages
without links pass on nothing. Working with that equation needs no global sum per step, and the
largest ``residual`` of the equation bounds the relative error of every single score.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.links import get_stored_page_links
from shelfwright.operators.skew import broadcast_if_small, with_group_size
from shelfwright.session import materialize_measured, drop_scratch_tables

_STEPS_PER_CYCLE = 9
_BYTES_PER_LINK = 24


def page_importance(
    graph: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Each page's PageRank, proven to lie within the share ``tolerance`` of the exact value.

    After every few power steps, the iterates are blended so that their residuals cancel (reduced
    rank extrapolation), which about halves the steps needed.
    """
    links = _build_weighted_links(graph, damping)
    state = graph.select(
        "fetch_id", F.lit(0.0).alias("score"), F.lit(1.0).alias("residual")
    )
    spent = []
    while True:
        steps, gram = _run_power_iterations(state, links)
        drop_scratch_tables(*spent)
        spent = [steps]
        state, worst_residual, total = _extrapolate_state(steps, gram)
        # Both a score and the total that it is divided by may be off by the worst residual.
        if worst_residual <= tolerance / (2 + tolerance):
            importance = (F.col("score") / total).alias("importance")
            return graph.join(state, "fetch_id").select("url_key", importance)


def _build_weighted_links(graph: DataFrame, damping: float) -> DataFrame:
    """The links with the ``share`` that each passes on; every page links to itself with none."""
    links = with_group_size(get_stored_page_links(graph), ["source"], "links").select(
        "source", "target", (damping / F.col("links")).alias("share")
    )
    to_itself = graph.select("fetch_id", "fetch_id", F.lit(0.0))
    links, measured = materialize_measured(
        links.union(to_itself), "shares", rows=F.count("*")
    )
    # With the same null tests in every step, the steps share one broadcast or shuffle of the links.
    links = links.filter(F.col("source").isNotNull() & F.col("target").isNotNull())
    return broadcast_if_small(links, measured["rows"] * _BYTES_PER_LINK)


def _run_power_iterations(
    state: DataFrame, links: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """The residuals ``r0``, ``r1``... of a cycle of power steps, and their inner products.

    A page's link to itself carries its earlier columns along, so each step is one join and one sum.
    """
    numbers = range(_STEPS_PER_CYCLE + 1)
    steps = state.withColumnRenamed("residual", "r0")
    for step in numbers[1:]:
        kept = (
            F.expr(f"sum(if(source = target, {name}, 0)) AS {name}")
            for name in steps.columns[1:]
        )
        steps = (
            links.join(steps.withColumnRenamed("fetch_id", "source"), "source")
            .groupBy(F.col("target").alias("fetch_id"))
            .agg(*kept, F.expr(f"sum(share * r{step - 1}) AS r{step}"))
        )
    products = {
        f"{i} {j}": F.expr(f"sum(r{i} * r{j})") for i in numbers for j in numbers[i:]
    }
    steps, sums = materialize_measured(steps, "rank-steps", **products)
    gram = [[sums[f"{min(i, j)} {max(i, j)}"] or 0.0 for j in numbers] for i in numbers]
    return steps, np.array(gram)


def _extrapolate_state(
    steps: DataFrame, gram: np.ndarray
) -> tuple[DataFrame, float, float]:
    """The next state, its largest residual and its total score.

    The extrapolation is used only if it beats the last plain iterate, which always converges.
    """
    size = len(gram)
    ridge = np.eye(size) * (1e-14 * gram.trace() or 1.0)
    weights = np.linalg.solve(gram + ridge, np.ones(size))
    blends = [
        _combine_iterates(weights / weights.sum()),
        _combine_iterates(np.eye(size)[-1]),
    ]
    figures = steps.agg(
        *(
            F.array(F.sum(F.abs(residual)), F.max(F.abs(residual)), F.sum(score))
            for score, residual in blends
        )
    ).first()
    best = min(range(len(blends)), key=lambda blend: figures[blend][0] or 0.0)
    (score, residual), (_, worst_residual, total) = blends[best], figures[best]
    state = steps.select("fetch_id", score.alias("score"), residual.alias("residual"))
    return state, worst_residual or 0.0, total or 1.0


def _combine_iterates(weights: np.ndarray) -> tuple[Column, Column]:
    """The weighted mean score and residual of the iterates; each adds the residuals before it."""
    score, residual = F.col("score"), F.lit(0.0)
    for step, weight in enumerate(weights):
        score += F.col(f"r{step}") * float(weights[step + 1 :].sum())
        residual += F.col(f"r{step}") * float(weight)
    return score, residual
