"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in the path length. Leaves are
pruned before each iteration since they connect no other nodes; in real policy data they account
for most edges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.distributed import joins
from coverbook.distributed.scratch import materialize

_Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component.

    No row is returned for the roots themselves.
    """
    high = F.greatest(src_col, dst_col)
    low = F.least(src_col, dst_col)
    oriented_edges = edges.filter(high > low).select(
        high.alias("high"), low.alias("low")
    )
    return _contract_to_stars(oriented_edges).toDF("node", "root")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract ``high``-to-``low`` edges into one edge from each node to its root."""
    edges = materialize(edges.distinct())
    join = _make_salted_join(edges)
    leaf_edges, core_edges = _split_off_leaves(edges, join)
    if core_edges.isEmpty():
        return leaf_edges
    core_stars = _contract_to_stars(_small_star(_large_star(core_edges, join), join))
    return materialize(core_stars.unionByName(_relink(leaf_edges, core_stars, join)))


def _make_salted_join(edges: DataFrame) -> _Join:
    """Return a join function that salts high-degree nodes, found by sampling both endpoints once."""
    return partial(
        joins.salted_join, hot=joins.find_hot_keys(_explode_endpoints(edges), ["high"])
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("high", "low")).alias("high"))


def _split_off_leaves(edges: DataFrame, join: _Join) -> tuple[DataFrame, DataFrame]:
    """Split the edges into leaf edges, whose ``high`` node has degree 1, and the rest."""
    internal_nodes = (
        _explode_endpoints(edges).groupBy("high").count().filter(F.col("count") > 1)
    )
    joined_df = materialize(join(edges, internal_nodes, ["high"], "left"))
    is_leaf = F.col("count").isNull()
    return joined_df.filter(is_leaf).drop("count"), joined_df.filter(~is_leaf).drop(
        "count"
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _relink(edges: DataFrame, parents: DataFrame, join: _Join) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its parent, if it has one."""
    joined_df = join(edges, parents.toDF("low", "lower"), ["low"], "left")
    return joined_df.select("high", F.coalesce("lower", "low").alias("low"))


def _large_star(edges: DataFrame, join: _Join) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return _relink(edges, _get_min_neighbours(edges), join)


def _small_star(edges: DataFrame, join: _Join) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = join(edges, _get_min_neighbours(edges), ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(new_high.alias("high"), F.col("lowest").alias("low"))
