"""Cluster similar sets so that the Jaccard join can plan their comparisons together.

Near-duplicates of one text share almost all their posting lists, so probing list by list would compare the same
two sets dozens of times. Counts per posting list and cluster show where that would happen; in those cases a cluster
probes the other's *member list* instead, which holds each member once. A member list covers everything the posting
lists do, so clustering affects only the cost of the search, never its results.

The ``camp`` column identifies a set's cluster. It is a struct of the number of ``members``, whether they are all
``joined`` in one connected component, and a ``name``. Sets whose group is too small to form a cluster share a
default cluster with ``members`` set to 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from formcast.llm.joins import salted_join
from formcast.session import materialize_scratch_table

POSTING_LIST_KEYS = ["key", "deleted"]

_CLUSTER_COLUMNS = ["camp", "other_camp"]
_MIN_CLUSTER_SIZE = 8


def assign_clusters(sets_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Add a ``camp`` column to sets with postings, clustering by ``component`` if large enough, else by longest posting list."""
    longest_lists_df = postings_df.groupBy("doc_id").agg(
        F.max(struct("n_whole", "key")).key.alias("home")
    )
    sets_df = sets_df.join(longest_lists_df, "doc_id").withColumn(
        "camp", _cluster_struct(lit(0), False, lit(0))
    )
    is_unassigned = col("camp.members") == 0
    unassigned_count = col("fellows")
    for group_key in ("component", "home"):
        sets_df = materialize_scratch_table(sets_df)
        sizes_df = sets_df.groupBy(group_key).agg(
            count("*").alias("count"), count_if(is_unassigned).alias("fellows")
        )
        new_cluster = when(
            is_unassigned & (unassigned_count >= _MIN_CLUSTER_SIZE),
            _cluster_struct(unassigned_count, group_key == "component", col(group_key)),
        )
        sets_df = salted_join(
            sets_df, sizes_df, [group_key], "doc_id", key_counts=sizes_df
        )
        sets_df = sets_df.withColumn("camp", coalesce(new_cluster, "camp")).drop(
            "count", "fellows"
        )
    return materialize_scratch_table(sets_df.drop("home"))


def with_member_list_keys(df: DataFrame) -> DataFrame:
    """Set the posting list key columns to the sentinel values that denote a cluster's member list."""
    return df.withColumns({"key": lit(0).cast("long"), "deleted": lit(False)})


def select_cheapest_lists(probes_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Select the lists to probe per ``camp`` and ``other_camp``: their shared posting lists, or the member list if cheaper.

    Matching is symmetric, so only the smaller cluster probes. A cluster already in one component does not probe itself.
    """
    cluster = col("camp")
    other_cluster = col("other_camp")
    probe_counts_df = probes_df.groupBy(*POSTING_LIST_KEYS, "camp").agg(
        count("*").cast("double").alias("asking")
    )
    posting_counts_df = postings_df.groupBy(*POSTING_LIST_KEYS, "other_camp").agg(
        count("*").alias("present")
    )
    shared_df = salted_join(
        probe_counts_df, posting_counts_df, POSTING_LIST_KEYS, "camp"
    ).filter((cluster < other_cluster) | ((cluster == other_cluster) & ~cluster.joined))
    shared_df = materialize_scratch_table(
        shared_df.select(
            *POSTING_LIST_KEYS,
            *_CLUSTER_COLUMNS,
            (col("asking") * col("present")).alias("cost")
        )
    )
    totals_df = shared_df.groupBy(*_CLUSTER_COLUMNS).agg(
        count("*").alias("count"), F.sum("cost").alias("total")
    )
    member_lists_df = totals_df.filter(
        (cluster.members > 0)
        & (col("total") > cluster.members.cast("double") * other_cluster.members)
    )
    member_lists_df = member_lists_df.select(*_CLUSTER_COLUMNS)
    posting_lists_df = salted_join(
        shared_df.drop("cost"),
        member_lists_df,
        _CLUSTER_COLUMNS,
        "key",
        "left_anti",
        key_counts=totals_df,
    )
    return materialize_scratch_table(
        posting_lists_df.unionByName(with_member_list_keys(member_lists_df))
    )


def _cluster_struct(member_count: Column, is_connected: bool, name: Column) -> Column:
    fields = {
        "members": member_count.cast("long"),
        "joined": lit(is_connected),
        "name": name.cast("long"),
    }
    return struct(*[value.alias(field) for field, value in fields.items()])
