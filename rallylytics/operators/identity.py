"""Player identities across archived rosters.

Roster ids are not reliable: one player can appear under several ids, and one id
under several spellings. Ids that share a normalised spelling are linked, and the
links are followed transitively: every connected component of the bipartite
graph ``player_id -- spelling`` is one identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.functions.names import display_name
from rallylytics.session import cut_lineage


def spellings(rosters: DataFrame) -> DataFrame:
    """``source_file, player_id, spelling``: roster names normalised, without alias replacement."""
    return rosters.select(
        "source_file", "player_id", display_name(F.col("player_name")).alias("spelling")
    )


def id_spellings(rosters: DataFrame) -> DataFrame:
    """Player ids listed under two or more spellings, with the sorted spellings and file count."""
    return (
        spellings(rosters)
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.array_sort(F.collect_set("spelling")).alias("names"),
            F.count_distinct("source_file").alias("files"),
        )
        .where(F.size("names") >= 2)
    )


def identity_clusters(rosters: DataFrame) -> DataFrame:
    """``player_id, cluster_id, cluster_size``: the smallest id of each id's component.

    Labels propagate by alternating minimum aggregations (id -> spelling -> id)
    over the distinct edge list until no label changes; each round is a pair of
    partially aggregated shuffles over edges, and its result is checkpointed to
    the shared folder so the lineage stays one round deep. A spelling shared by
    very many ids is still one partial minimum per task.
    """
    edges = (
        spellings(rosters)
        .where(F.col("player_id").isNotNull() & F.col("spelling").isNotNull())
        .select("player_id", "spelling")
        .distinct()
    )
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select("player_id", F.col("player_id").alias("label")).distinct())
    while True:
        by_spelling = (
            edges.join(labels, "player_id").groupBy("spelling").agg(F.min("label").alias("label"))
        )
        relabelled = (
            edges.join(by_spelling, "spelling").groupBy("player_id").agg(F.min("label").alias("label"))
        )
        relabelled = cut_lineage(relabelled)
        changed = (
            relabelled.alias("new")
            .join(labels.alias("old"), "player_id")
            .where(F.col("new.label") != F.col("old.label"))
            .limit(1)
            .count()
        )
        labels = relabelled
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "player_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
