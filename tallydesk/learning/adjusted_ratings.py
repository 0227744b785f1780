"""Agent ratings adjusted for requester bias and small sample sizes.

A rating is modelled as the overall mean plus an agent effect plus a requester effect, with
a ridge penalty on all effects. Given the agent effects, each requester effect has a closed form. Substituting
it leaves one linear equation per agent, which the preconditioned conjugate gradient method solves in about ten
iterations. Agent and requester counts both grow with the data, so every vector stays a DataFrame; only three scalars
are collected to the driver per iteration. The agent-requester pairs are bucketed twice, once by each key, so an
iteration shuffles only vectors and their partial sums.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, pmod, sequence

from tallydesk.functions.columns import lookup, totals
from tallydesk.functions.frames import union_by_name
from tallydesk.operators.tallies import aggregate_staged_tickets
from tallydesk.session import bounded_tasks, run_in_parallel
from tallydesk.storage.scratch import materialize_bucketed, materialize
from tallydesk.vocabulary import RATINGS

# Each bucket shuffles its own partial sums every iteration, so buckets are as large as a task can aggregate in memory.
_MAX_PAIRS_PER_BUCKET = 2**22


class BucketedPairs:
    """Agent-requester pairs bucketed by one key. Hot keys that exceed the bucket size are salted to reduce skew."""

    def __init__(self, pairs: DataFrame, key: str, count: int):
        num_buckets = max(
            pairs.sparkSession.sparkContext.defaultParallelism,
            count // _MAX_PAIRS_PER_BUCKET + 1,
        )
        pairs_per_bucket = count // num_buckets + 1
        # Safe to collect: there are always fewer hot keys than buckets.
        hot_keys = (
            pairs.groupBy(key).count().filter(col("count") > pairs_per_bucket).collect()
        )
        salt_counts = {
            value: pair_count // pairs_per_bucket + 1 for value, pair_count in hot_keys
        }
        self._key = key
        self._shares = (
            coalesce(lookup(key, salt_counts), lit(1)) if salt_counts else lit(1)
        )
        salt = pmod(F.hash("agent_id", "employee_id"), self._shares)
        self._pairs = materialize_bucketed(
            pairs.withColumn("share", salt), key, "share", buckets=num_buckets
        )

    def join(self, vector_df: DataFrame) -> DataFrame:
        """Join the pairs to a vector with one row per key, without shuffling or sorting the pairs."""
        replicated_df = vector_df.withColumn(
            "share", explode(sequence(lit(0), self._shares - 1))
        )
        return self._pairs.join(
            replicated_df.hint("shuffle_hash"), [self._key, "share"]
        )


def adjusted_csat(
    tickets_df: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 1e-9,
    max_passes: int = 500,
) -> DataFrame:
    """Compute the overall mean plus the agent effect for each agent with valid ratings from known requesters.

    Every `adjusted_csat` is provably within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only with a positive penalty")
    rated_df = tickets_df.filter(
        "agent_id IS NOT NULL AND employee_id IS NOT NULL"
    ).filter(col("satisfaction_rate").isin(*RATINGS))
    pair_keys = ("agent_id", "employee_id")
    with bounded_tasks(tickets_df):
        pairs = materialize(
            aggregate_staged_tickets(rated_df, *pair_keys).select(
                *pair_keys, "responses", "csat_points_sum"
            )
        )
    mean, count = pairs.selectExpr(
        "coalesce(sum(csat_points_sum) / sum(responses), 0)", "count(*)"
    ).first()
    by_agent, by_requester = run_in_parallel(
        pairs.sparkSession,
        [partial(BucketedPairs, pairs, key, count) for key in pair_keys],
    )
    matvec = partial(
        with_guess_image, by_agent=by_agent, by_requester=by_requester, penalty=penalty
    )
    solution_df = _solve_conjugate_gradient(
        _build_equations(pairs, by_requester, mean, penalty),
        matvec,
        tolerance,
        max_passes,
    )
    return solution_df.select(
        "agent_id",
        "responses",
        "csat_points_sum",
        (col("effect") + mean).alias("adjusted_csat"),
    )


def _build_equations(
    pairs: DataFrame, by_requester: BucketedPairs, mean: float, penalty: float
) -> DataFrame:
    """Build each agent's equation: the right-hand side (`residual` when all effects are 0), diagonal and row sum."""
    centered_points = col("csat_points_sum") - col("responses") * mean
    requesters_df = pairs.groupBy("employee_id").agg(
        (F.sum("responses") + penalty).alias("stiffness"),
        F.sum(centered_points).alias("requester_surplus"),
    )
    pair_weight = col("responses") / col("stiffness")
    return (
        by_requester.join(requesters_df)
        .groupBy("agent_id")
        .agg(
            *totals("responses", "csat_points_sum"),
            F.sum(centered_points - pair_weight * col("requester_surplus")).alias(
                "residual"
            ),
            (F.sum((1 - pair_weight) * col("responses")) + penalty).alias("diagonal"),
            ((F.sum(pair_weight) + 1) * penalty).alias("row_sum"),
        )
    )


def _solve_conjugate_gradient(
    equations_df: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Solve with the Chronopoulos and Gear (1989) conjugate gradient variant, which needs one reduction per iteration.

    The matrix is diagonally dominant with no positive off-diagonal entries, so the error in each effect
    is bounded by the maximum ratio of an absolute residual to its row sum.
    """
    zero = lit(0.0)
    state = materialize(equations_df).withColumns(
        {"effect": zero, "direction": zero, "direction_image": zero}
    )
    prev_gamma = prev_alpha = None
    for _ in range(max_passes):
        state = materialize(
            matvec(state.withColumn("guess", expr("residual / diagonal")))
        )
        gamma, delta, error_bound = state.selectExpr(
            "sum(residual * guess)",
            "sum(guess_image * guess)",
            "coalesce(max(abs(residual) / row_sum), 0)",
        ).first()
        if error_bound <= tolerance:
            return state
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - beta * gamma / prev_alpha if prev_alpha else delta)
        direction_expr = f"(guess + {beta}D * direction)"
        direction_image_expr = f"(guess_image + {beta}D * direction_image)"
        state = state.withColumns(
            {
                "effect": expr(f"effect + {alpha}D * {direction_expr}"),
                "residual": expr(f"residual - {alpha}D * {direction_image_expr}"),
                "direction": expr(direction_expr),
                "direction_image": expr(direction_image_expr),
            }
        )
        prev_gamma, prev_alpha = gamma, alpha
    raise RuntimeError(f"the agent effects did not converge in {max_passes} passes")


def with_guess_image(
    state: DataFrame,
    by_agent: BucketedPairs,
    by_requester: BucketedPairs,
    penalty: float,
) -> DataFrame:
    """Add `guess_image`, the product of the matrix and `guess`, to `state` without materializing the matrix."""
    requesters_df = (
        by_agent.join(state.select("agent_id", "guess"))
        .groupBy("employee_id")
        .agg(
            expr(f"sum(responses * guess) / (sum(responses) + {penalty}D) AS absorbed")
        )
    )
    # Aggregate before the union, so the many partial sums are not shuffled with all the state columns.
    requester_term = expr("-sum(responses * absorbed) AS guess_image")
    requester_terms_df = (
        by_requester.join(requesters_df).groupBy("agent_id").agg(requester_term)
    )
    agent_terms_df = state.withColumn(
        "guess_image", expr(f"(responses + {penalty}D) * guess")
    )
    return (
        union_by_name([agent_terms_df, requester_terms_df])
        .groupBy("agent_id")
        .agg(*totals(*agent_terms_df.columns[1:]))
    )
