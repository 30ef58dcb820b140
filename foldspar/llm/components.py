"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
)

from foldspar.llm.frames import with_group_aggregates
from foldspar.sources import storage


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``parent``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    return oriented.filter("node != parent").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's minimum parent, if it has one."""
    child_edges = edges.select(
        col("parent").alias("at"), "node", col("parent").alias("offer")
    )
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("offer"))
        .select("node", lit(None), "offer")
    )
    relinked = with_group_aggregates(
        child_edges.union(min_parents), ["at"], "node", {"parent": (F.min, "offer")}
    )
    return relinked.filter("node IS NOT NULL").select("node", "parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its minimum parent."""
    with_min_parent = with_group_aggregates(
        edges, ["node"], "parent", {"smallest": (F.min, "parent")}
    )
    return _orient_edges(
        with_min_parent.select(explode(array("node", "parent")), "smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count_if(col("is_parent") == 0).alias("n_parents"), count("*").alias("n")
    )
    return degrees.filter("n_parents > 0 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum reachable node. Minimum nodes themselves are omitted.

    ``edges`` must have two columns of the same type. Direction, duplicates and edges with a null endpoint are
    ignored. The number of steps is logarithmic in the longest path length, and each step is materialized as a table.
    """
    folder = storage.output_folder(edges.sparkSession, None, "components")

    def materialize(df: DataFrame) -> DataFrame:
        return storage.save_table(df, storage.new_attempt_path(folder, "step"))

    edges = materialize(_orient_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges).distinct())))
    return edges.withColumnRenamed("parent", "component")
