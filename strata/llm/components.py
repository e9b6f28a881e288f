"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def checkpointed(frame: DataFrame) -> DataFrame:
    """The rows, written to the shared checkpoint folder, so that later steps read them again instead of making them."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def least_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the least node that the links reach, itself included."""
    label = np.arange(size)
    while True:
        least = label.copy()
        np.minimum.at(least, label[left], label[right])
        np.minimum.at(least, label[right], label[left])
        least = least[least]
        least = least[label]
        if (least == label).all():
            return label
        label = least


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of the component of every node that has a link.

    `links` has left and right (long), in any order and number; null ends are ignored. Returns node and
    component_id, without the nodes that are the least of their own component. Each round points every
    node at the least of its neighbours, first for the larger neighbours, then for the smaller ones, until
    nothing changes; the links stay in the cluster, and each round's are written to the checkpoint folder.
    """
    spark: SparkSession = links.sparkSession
    links = links.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("to"))
    links = checkpointed(links.where("node <> to").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.withColumnRenamed("to", "component_id")
        before = state
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        links = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = links.distinct()
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        moved = links.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = checkpointed(moved.union(least.select("node", F.col("least").alias("to"))).distinct())
