"""Importance of the nodes of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.skew import salted_join
from shopframe.sources.storage import write_parquet

FOLLOW = 0.85
#: Rounds end once none changes a score by more than this share of it.
TOLERANCE = 2e-4
MAX_ROUNDS = 200


def link_scores(nodes: DataFrame, key: str, refs: str, path: str, follow: float = FOLLOW,
                tolerance: float = TOLERANCE) -> DataFrame:
    """``key`` and ``score``: how often a walker is at a node who follows one
    of its links with probability ``follow`` and else starts anew anywhere.

    ``refs`` lists a node's links; repeated ones weigh more, links to itself
    count, and those to unknown nodes do not.  From a node without links the
    walker starts anew.  Scores add up to 1.

    Starting anew after a dead end scales all scores alike, so the rounds leave
    it out and the end result is normalised.  Every round's scores are written
    below ``path``: a lost executor costs part of one round, not all before it.
    """
    links = nodes.select(F.col(key).alias("node"), F.explode(refs).alias("to"))
    known = salted_join(links, nodes.select(F.col(key).alias("to")), "to")
    targets = known.groupBy("node").agg(F.collect_list("to").alias("targets"))
    graph = write_parquet(nodes.select(F.col(key).alias("node")).join(targets, "node", "left"), f"{path}/graph")
    scores = graph.select("node", F.lit(1.0).alias("score"))
    for number in range(MAX_ROUNDS):
        sent = (graph.where("targets is not null").join(scores, "node")
                .select(F.explode("targets").alias("node"), (F.col("score") / F.size("targets")).alias("part"))
                .groupBy("node").agg(F.sum("part").alias("received")))
        fresh = F.lit(1.0) + follow * F.coalesce("received", F.lit(0.0))
        scores = write_parquet(
            scores.withColumnRenamed("score", "last").join(sent, "node", "left").select("node", fresh.alias("score"), "last"),
            f"{path}/round-{number}")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("last")) / F.col("score"))).first()[0]
        if change is None or change <= tolerance:
            break
        scores = scores.drop("last")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select(F.col("node").alias(key), (F.col("score") / F.lit(total)).alias("score"))
