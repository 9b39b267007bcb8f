"""Trust and distrust of web hosts, by personalised PageRank over the links between them.

Trust flows from trusted seeds along their links, since good hosts seldom link to bad ones. Distrust
flows from blocked seeds against the links, since linking to a bad host is what gives a host away;
being linked from one is not its fault. Either way a link weighs by its share of the links of the
host that sets it, so the hosts of a link farm cannot dilute their distrust by being many.

The links are partitioned once, with those of large hosts cut into slices, and only scores are
shuffled from then on. Several steps run as one job, which stores the running totals.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, sequence, xxhash64

from leadline.llm.corpus import repartition_for_compute, staged
from leadline.operators.lookup import lookup_join
from leadline.operators.skew import SLICE_COLUMN, KeySlices
from leadline.session import cached

NODE = ("trusted", "host")

# Jobs start with one step and double up to this many, so a shallow graph wastes few.
MAX_STEPS_PER_JOB = 8


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    threshold: float | None = None,
) -> DataFrame:
    """The ``trust`` and ``distrust`` of each ``host`` that either one reaches.

    ``links`` lead from a ``host`` to a ``target``, and ``seeds`` say of a ``host`` whether it is
    ``trusted`` or blocked. Each seed starts with a score of 1, so that scores do not shrink as the
    graph grows. At every step each link passes on its weight times ``damping`` of what has just
    arrived at its one end. This goes on until no score can rise by more than ``tolerance``, however
    many seeds there are.

    With a ``threshold`` it ends sooner, once it is certain of every host but the blocked seeds
    whether its distrust would reach both that and its trust. The scores are then lower bounds.

    Links to the same host and rows with a null are ignored, and repeated rows count once.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    if not tolerance > 0:
        raise ValueError("tolerance must be above 0")
    arcs = _build_edges(links)
    slices = KeySlices.of(arcs, NODE, ["salt"])
    sliced = (
        arcs.withColumn(SLICE_COLUMN, slices.slice_of_row()) if slices.cuts else arcs
    )
    seeds = seeds.select(*NODE).dropna().distinct()
    scores = staged(seeds.selectExpr(*NODE, "1D AS mass", "0D AS settled"))
    with cached(
        repartition_for_compute(sliced.drop("salt"), *_join_keys(slices))
    ) as placed:
        steps = 1
        while max(to_come := _max_remaining_gain(scores, damping)) > tolerance:
            if threshold is not None and _verdicts_are_final(
                scores, seeds, threshold, *to_come
            ):
                break
            enough = math.ceil(math.log(tolerance / max(to_come), damping))
            scores = staged(
                _advance(scores, placed, slices, damping, min(steps, enough) or 1)
            )
            steps = min(2 * steps, MAX_STEPS_PER_JOB)
    return _sum_scores_by_host(scores)


def _verdicts_are_final(
    scores: DataFrame,
    seeds: DataFrame,
    threshold: float,
    more_trust: float,
    more_distrust: float,
) -> bool:
    """Whether no verdict can change, given the most that each score can still rise by."""
    if more_distrust >= threshold:
        # That could block a host which nothing has reached yet.
        return False
    trust = col("trust")
    distrust = col("distrust")
    least = lit(threshold)
    may_be_blocked = distrust + more_distrust >= greatest(least, trust)
    may_be_allowed = distrust < greatest(least, trust + more_trust)
    undecided = _sum_scores_by_host(scores).filter(may_be_blocked & may_be_allowed)
    return undecided.join(seeds.filter("NOT trusted"), "host", "anti").isEmpty()


def _sum_scores_by_host(scores: DataFrame) -> DataFrame:
    return scores.groupBy("host").agg(
        expr("sum(if(trusted, settled + mass, 0)) AS trust"),
        expr("sum(if(trusted, 0, settled + mass)) AS distrust"),
    )


def _advance(
    scores: DataFrame, arcs: DataFrame, slices: KeySlices, damping: float, steps: int
) -> DataFrame:
    """Move each node's ``mass`` on by some steps, and add all that passes a node to ``settled``.

    What passes is summed by Horner's rule: it travels beside the mass, and the mass at the start is
    put in again at every step. So each step reads the one before it just once.
    """
    start = scores.filter("mass > 0")
    put_in = start.selectExpr(*NODE, "0D", "mass")
    put_in_last = scores.selectExpr(*NODE, "0D", "mass + settled")
    shares = [
        (damping * col(name) / col("count")).alias(name) for name in ("mass", "settled")
    ]
    moving = start.selectExpr(*NODE, "mass", "0D AS settled")
    for added in [put_in] * (steps - 1) + [put_in_last]:
        if slices.cuts:
            every_slice = sequence(slices.first_slice(), slices.last_slice())
            moving = moving.withColumn(SLICE_COLUMN, explode(every_slice))
        moving = (
            arcs.join(moving.hint("shuffle_hash"), _join_keys(slices))
            .select("trusted", col("target").alias("host"), *shares)
            .union(added)
            .groupBy(*NODE)
            .agg(F.sum("mass").alias("mass"), F.sum("settled").alias("settled"))
        )
    return moving


def _join_keys(slices: KeySlices) -> list[str]:
    """Without slices, the sums of one step are already where the next one needs them."""
    return [*NODE, SLICE_COLUMN] if slices.cuts else list(NODE)


def _build_edges(links: DataFrame) -> DataFrame:
    """Each link forwards for trust and backwards for distrust, with its host's link ``count``."""
    distinct = staged(
        links.filter("host != target").select("host", "target").distinct()
    )
    counted = lookup_join(
        distinct, distinct.groupBy("host").count(), ["host"], spread_by="target"
    )
    both_ways = (
        "stack(2, true, host, target, false, target, host) AS (trusted, host, target)"
    )
    return staged(counted.selectExpr(both_ways, "count")).withColumn(
        "salt", xxhash64("host", "target")
    )


def _max_remaining_gain(moving: DataFrame, damping: float) -> list[float]:
    """The most trust, and the most distrust, that any one host can still gain.

    All moving trust could meet at one host. Distrust is averaged, and so never gathers.
    """
    most = "sum(mass) FILTER (WHERE trusted)", "max(mass) FILTER (WHERE NOT trusted)"
    return [
        (mass or 0) * damping / (1 - damping)
        for mass in moving.selectExpr(*most).first()
    ]
