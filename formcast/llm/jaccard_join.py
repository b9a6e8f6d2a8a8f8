"""Exact Jaccard self-join on word shingles, using the pigeonhole signatures from ``segments``.

Each shingle set allocates its probe units to the segments with the shortest posting lists. The join runs in
stages of increasing cost:

1. Identical sets are deduplicated to one representative document.
2. A set with enough segments unique to it has a zero-cost allocation and cannot have a match.
   This prunes most of a corpus in a single aggregation.
3. A set whose cheapest allocation probes only short posting lists is compared with every set on them.
4. The remaining *dense* sets get a separate index that includes their one-deletion neighbourhoods, so that
   they can allocate two units to cheap segments and skip more than half of the expensive ones.
5. Two clusters of dense sets (see ``camps``) that co-occur on many posting lists are joined only once.
6. Bitmaps that scale with set size filter out false positives from that join before any text is shuffled.

Posting lists and candidates are never truncated, and every match is verified against the texts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    try_element_at,
    when,
    zip_with,
)

from formcast.llm.camps import (
    POSTING_LIST_KEYS,
    select_cheapest_lists,
    with_member_list_keys,
    assign_clusters,
)
from formcast.llm.components import connected_components
from formcast.llm.documents import select_texts, deduplicate_by_doc_id
from formcast.llm.joins import (
    join_doc_column,
    broadcast_if_small,
    salt_skewed_keys,
    salted_join,
)
from formcast.llm.segments import (
    SimilarityConfig,
    compute_set_profiles,
    explode_shingles,
    compute_signatures,
    verified,
    compute_wide_bitmaps,
)
from formcast.operators.skew import SALT_COLUMN
from formcast.session import materialize_result, materialize_scratch_table

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]

# Performance tuning only: these affect which stage finds a match, never whether it is found.
_MAX_SHORT_LIST_SIZE = 8
_MAX_HUBS_PER_SET = 2


class _InvertedIndex(NamedTuple):
    """The posting lists of signatures shared by multiple sets, and the lists that each set probes."""

    postings: DataFrame
    probes: DataFrame


class _SearchState(NamedTuple):
    members: DataFrame
    """``doc_id, n_shingles`` and the ``representative`` of its set, for every document."""
    contenders: DataFrame
    """``doc_id, text`` of the representatives that may have a match."""
    short_pairs: DataFrame
    """All candidate pairs in which at least one set is not dense."""
    crowd: _InvertedIndex
    traits: DataFrame
    """Output of ``_compute_pruning_stats`` for the dense sets."""


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components and return ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` in the component. Dense sets are first compared with the hubs of
    the posting lists they probe. After that, only candidates in different components are checked, so a large
    group of near duplicates is connected without enumerating all its pairs.

    A null or empty text forms its own component, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped and duplicate ids count once. Other columns are ignored, and empty input gives empty output.
    The result is materialized to shared storage, and scratch tables are deleted before returning.
    """
    return materialize_result(
        docs.sparkSession, lambda: _compute_groups(docs, similarity)
    )


def _compute_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    state = _prepare_search(docs, similarity)
    initial_edges = _verify_candidates(
        state.short_pairs.union(_generate_hub_candidates(state, similarity)),
        state,
        similarity,
    )
    components = connected_components(initial_edges.drop("jaccard"))
    extra_edges = materialize_scratch_table(
        _verify_candidates(
            _generate_cross_component_candidates(state, similarity, components),
            state,
            similarity,
        )
    )
    if not extra_edges.isEmpty():
        components = connected_components(components.union(extra_edges.drop("jaccard")))
    components = components.toDF("representative", "component")
    return salted_join(
        state.members, components, ["representative"], "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matches between distinct sets, and each document's ``representative``.

    Matches have the columns ``doc_id, other_id, jaccard``, with ``doc_id < other_id``. Edge cases are handled as in
    ``find_near_duplicate_groups``. Prefer that function when groups of near duplicates may be large.
    """
    state = _prepare_search(docs, similarity)
    empty_components = state.members.select("doc_id", "representative").limit(0)
    candidates = state.short_pairs.union(
        _generate_cross_component_candidates(state, similarity, empty_components)
    )
    return _verify_candidates(candidates, state, similarity), state.members


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = find_near_duplicate_groups(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    docs, component_col = join_doc_column(
        docs, broadcast_if_small(materialize_scratch_table(duplicates)), "component_id"
    )
    return docs.filter(col(component_col).isNull()).drop(component_col)


def _prepare_search(docs: DataFrame, similarity: SimilarityConfig) -> _SearchState:
    if not (0 < similarity.percent <= 100 and similarity.shingle_words > 0):
        raise ValueError(
            f"A similarity needs at least one word and 1 to 100 percent, not {similarity}."
        )
    texts = deduplicate_by_doc_id(select_texts(docs))
    profiles = materialize_scratch_table(compute_set_profiles(texts, similarity))
    exact_duplicates = materialize_scratch_table(_find_exact_duplicates(profiles))
    members = profiles.join(exact_duplicates, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first_id", "doc_id").alias("representative"),
    )
    representatives = texts.join(
        broadcast_if_small(exact_duplicates), "doc_id", "left_anti"
    )
    unshared_counts = _count_unshared_keys(
        compute_signatures(representatives, similarity, deletions=False),
        ["doc_id", "band"],
    )
    candidate_bands = (
        profiles.join(exact_duplicates, "doc_id", "left_anti")
        .select("doc_id", inline("bands"))
        .join(unshared_counts, ["doc_id", "band"], "left")
        .filter(coalesce("unshared", lit(0)) < col("units"))
    )
    candidate_docs = materialize_scratch_table(
        texts.join(_materialize_ids(candidate_bands), "doc_id", "left_semi")
    )

    index = _index(candidate_docs, similarity, deletions=False)
    dense_ids = _materialize_ids(
        index.probes.filter(col("cost") > _MAX_SHORT_LIST_SIZE)
    )
    short_postings = index.postings.filter(col("n_whole") <= _MAX_SHORT_LIST_SIZE + 1)
    short_pairs = (
        index.probes.filter(col("cost") <= _MAX_SHORT_LIST_SIZE)
        .join(dense_ids, "doc_id", "left_anti")
        .join(
            short_postings.select(*POSTING_LIST_KEYS, col("doc_id").alias("other_id")),
            POSTING_LIST_KEYS,
        )
        .select("doc_id", "other_id")
    )
    dense_docs = candidate_docs.join(dense_ids, "doc_id", "left_semi")
    pruning_stats = materialize_scratch_table(
        _compute_pruning_stats(dense_docs, similarity)
    )
    dense_docs = candidate_docs.join(
        broadcast_if_small(pruning_stats.select("doc_id")), "doc_id", "left_semi"
    )
    return _SearchState(
        members,
        candidate_docs,
        short_pairs,
        _index(dense_docs, similarity, deletions=True),
        pruning_stats,
    )


def _materialize_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize_scratch_table(df.select("doc_id").distinct()))


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return ``doc_id, first_id`` for each document with the same non-empty set as a document with a smaller id."""
    non_empty = profiles.filter(col("size") > 0).select("doc_id", "digest")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("count")
    )
    digest_groups = materialize_scratch_table(digest_groups.filter(col("count") > 1))
    joined = salted_join(
        non_empty, digest_groups, ["digest"], "doc_id", key_counts=digest_groups
    )
    return joined.filter(col("doc_id") != col("first_id")).select("doc_id", "first_id")


def _count_unshared_keys(entries: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count the globally unique keys in each group, without joining key counts back to ``entries``."""
    key_counts = entries.groupBy("key").agg(
        count("*").alias("uses"), *[F.min(name).alias(name) for name in group_cols]
    )
    return (
        key_counts.filter(col("uses") == 1)
        .groupBy(*group_cols)
        .agg(count("*").alias("unshared"))
    )


def _index(
    docs: DataFrame, similarity: SimilarityConfig, deletions: bool
) -> _InvertedIndex:
    signatures = compute_signatures(docs, similarity, deletions)
    list_sizes = signatures.groupBy("key").agg(
        count("*").alias("count"), count_if(~col("deleted")).alias("n_whole")
    )
    list_sizes = materialize_scratch_table(
        list_sizes.filter((col("count") > 1) & (col("n_whole") > 0))
    )
    postings = materialize_scratch_table(
        salted_join(signatures, list_sizes, ["key"], "doc_id", key_counts=list_sizes)
    )
    return _InvertedIndex(
        postings,
        materialize_scratch_table(_select_cheapest_probes(postings, deletions)),
    )


def _select_cheapest_probes(postings: DataFrame, deletions: bool) -> DataFrame:
    """Return the posting lists each set probes, with their costs, after skipping its ``spare`` most expensive units.

    A segment's first unit probes for sets with an identical segment. Its second probes for sets with one extra
    shingle and, via its own deletion signatures, for sets with one fewer. Segments that match no other set are free.
    """
    deleted = col("deleted")
    n_whole = col("n_whole")
    unit = col("unit")
    base_cols = ["key", "doc_id", "band", "segment", "spare"]
    probes = postings.select(
        *base_cols,
        lit(False).alias("deleted"),
        when(deleted, 2).otherwise(1).alias("unit"),
        when(deleted, n_whole).otherwise(n_whole - 1).alias("cost"),
    )
    ranking_cost = col("cost")
    if deletions:
        probes = probes.union(
            postings.filter(~deleted).select(
                *base_cols, lit(True), lit(2), col("count") - n_whole
            )
        )
        segment_window = Window.partitionBy("doc_id", "band", "segment")
        first_cost, second_cost = (
            F.sum(when(unit == n, col("cost")).otherwise(0)).over(segment_window)
            for n in (1, 2)
        )
        # The second unit requires the first. If it is cheaper, use the mean cost for both so that they rank together.
        mean_cost = (first_cost + second_cost) / 2
        ranking_cost = when(unit == 1, least(first_cost, mean_cost)).otherwise(
            greatest(second_cost, mean_cost)
        )
    cost_desc_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("price"), "segment", desc("unit")
    )
    return (
        probes.repartition("doc_id", "band")
        .withColumn("price", ranking_cost)
        .withColumn("place", dense_rank().over(cost_desc_window))
        .filter((col("place") > col("spare")) & (col("cost") > 0))
        .select(*POSTING_LIST_KEYS, "doc_id", "cost")
    )


def _compute_pruning_stats(
    dense_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the inputs to the size and bitmap filters, dropping dense sets that cannot match any other.

    ``reach`` is the size of the largest set that a set could match, given its number of shared shingles. The
    bitmap holds the parity of its shingle count in each of 256 hash buckets, so the Hamming distance between two
    bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    shingles = explode_shingles(dense_docs, similarity)
    percent = similarity.percent
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("key", lit(64)).cast("int")
    )
    word_index = pmod(shiftright("key", 6), lit(len(_BITMAP_COLUMNS)))
    bitmap_aggs = [
        bit_xor(when(word_index == n, bit_mask).otherwise(0)).alias(name)
        for n, name in enumerate(_BITMAP_COLUMNS)
    ]
    return (
        shingles.groupBy("doc_id")
        .agg(count("*").alias("size"), *bitmap_aggs)
        .join(_count_unshared_keys(shingles, ["doc_id"]), "doc_id", "left")
        .withColumn(
            "reach",
            expr(
                f"(size - coalesce(unshared, 0)) * {100 + percent} div {percent} - size"
            ),
        )
        .filter(100 * col("reach") >= percent * col("size"))
        .drop("unshared")
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name.removeprefix('doc_')}" for name in df.columns])


def _passes_size_filter() -> Column:
    return (col("size") <= col("other_reach")) & (col("other_size") <= col("reach"))


def _hamming_distance() -> Column:
    return sum(
        bit_count(col(name).bitwiseXOR(col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )


def _within_distance_bound(distance: Column, similarity: SimilarityConfig) -> Column:
    total_size = col("size") + col("other_size")
    return (100 + similarity.percent) * distance <= (
        100 - similarity.percent
    ) * total_size


def _passes_bitmap_filter(similarity: SimilarityConfig) -> Column:
    return _within_distance_bound(_hamming_distance(), similarity)


def _passes_wide_bitmap_filter(similarity: SimilarityConfig) -> Column:
    """Apply the wide bitmap filter. Null if the sets differ too much in size to share a bitmap width, or to match."""
    bitmap, other_bitmap = (
        try_element_at(name, least("width", "other_width"))
        for name in ("bitmaps", "other_bitmaps")
    )
    word_distances = zip_with(
        bitmap,
        other_bitmap,
        lambda word, other_word: bit_count(word.bitwiseXOR(other_word)),
    )
    return _within_distance_bound(
        aggregate(word_distances, lit(0).cast("long"), lambda acc, x: acc + x),
        similarity,
    )


def _generate_hub_candidates(
    state: _SearchState, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each dense set with the nearest hubs of the posting lists it probes.

    A list's hub is the set on it whose segments are shared most often.
    """
    postings = state.crowd.postings
    hub_scores = (
        postings.filter(~col("deleted"))
        .groupBy("doc_id", "band")
        .agg(F.sum("n_whole").alias("company"))
    )
    hubs = (
        postings.join(hub_scores, ["doc_id", "band"])
        .groupBy(*POSTING_LIST_KEYS)
        .agg(F.max(struct("company", "doc_id")).doc_id.alias("other_id"))
    )
    probed_hubs = salted_join(state.crowd.probes, hubs, POSTING_LIST_KEYS, "doc_id")
    pairs = materialize_scratch_table(
        probed_hubs.select("doc_id", "other_id").distinct()
    )
    pairs_with_stats = salted_join(
        pairs, _with_other_prefix(state.traits), ["other_id"], "doc_id"
    ).join(state.traits, "doc_id")
    candidates = pairs_with_stats.filter(
        (col("doc_id") != col("other_id"))
        & _passes_size_filter()
        & _passes_bitmap_filter(similarity)
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(_hamming_distance(), "other_id")
    )
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= _MAX_HUBS_PER_SET)
        .select("doc_id", "other_id")
    )


def _generate_cross_component_candidates(
    state: _SearchState, similarity: SimilarityConfig, components: DataFrame
) -> DataFrame:
    """Return all candidate pairs of dense sets that are in different ``components`` and pass the pruning filters.

    Each posting list is grouped by cluster (``camp``), ``size`` and ``reach``. A set probes only the groups on the
    lists selected for its cluster, and skips whole groups that fail the size filter.
    """
    dense_sets = state.traits.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    dense_sets = assign_clusters(
        dense_sets.withColumn("component", coalesce("component", "doc_id")),
        state.crowd.postings,
    )
    probes = materialize_scratch_table(
        state.crowd.probes.drop("cost").join(dense_sets, "doc_id")
    )
    postings = state.crowd.postings.select(
        *POSTING_LIST_KEYS, col("doc_id").alias("other_id")
    )
    postings = salted_join(
        postings,
        probes.select(*POSTING_LIST_KEYS).distinct(),
        POSTING_LIST_KEYS,
        "other_id",
    )
    postings = materialize_scratch_table(
        postings.join(_with_other_prefix(dense_sets), "other_id")
    )
    selected_lists = select_cheapest_lists(probes, postings)
    probes, postings = probes.unionByName(
        with_member_list_keys(dense_sets)
    ), postings.unionByName(with_member_list_keys(_with_other_prefix(dense_sets)))

    group_keys = [*POSTING_LIST_KEYS, "other_camp", "other_size", "other_reach"]
    candidate_groups = salted_join(
        selected_lists,
        postings.select(*group_keys).distinct(),
        [*POSTING_LIST_KEYS, "other_camp"],
        "camp",
    )
    group_probes = materialize_scratch_table(
        salted_join(
            probes, candidate_groups, [*POSTING_LIST_KEYS, "camp"], "doc_id"
        ).filter(_passes_size_filter())
    )

    postings = materialize_scratch_table(
        salted_join(
            postings,
            group_probes.select(*group_keys).distinct(),
            group_keys,
            "other_id",
        )
    )
    candidate_ids = _materialize_ids(
        group_probes.select("doc_id").union(postings.select("other_id"))
    )
    bitmaps = materialize_scratch_table(
        compute_wide_bitmaps(
            state.contenders.join(candidate_ids, "doc_id", "left_semi"), similarity
        )
    )

    # A group can have both many postings and many probes, so salt both sides of the join.
    postings, group_probes = (
        side.withColumnRenamed(SALT_COLUMN, "block")
        for side in salt_skewed_keys(postings, group_probes, group_keys, "other_id")
    )
    postings, probe_counts = (
        postings.join(_with_other_prefix(bitmaps), "other_id"),
        group_probes.groupBy(*group_keys, "block").count(),
    )
    pairs = salted_join(
        group_probes.join(bitmaps, "doc_id"),
        postings,
        [*group_keys, "block"],
        "doc_id",
        key_counts=probe_counts,
    )
    component = col("component")
    other_component = col("other_component")
    is_cross_component = when(
        col("camp") == col("other_camp"), component < other_component
    ).otherwise(component != other_component)
    is_candidate = when(
        is_cross_component & _passes_bitmap_filter(similarity),
        _passes_wide_bitmap_filter(similarity),
    )
    return pairs.filter(is_candidate).select("doc_id", "other_id")


def _verify_candidates(
    candidates: DataFrame, state: _SearchState, similarity: SimilarityConfig
) -> DataFrame:
    id_cols = ["doc_id", "other_id"]
    pairs = candidates.filter(col("doc_id") != col("other_id")).select(
        least(*id_cols), greatest(*id_cols)
    )
    pairs = materialize_scratch_table(pairs.toDF(*id_cols).distinct())
    with_left_text = salted_join(pairs, state.contenders, ["doc_id"], "other_id")
    other_texts = state.contenders.toDF("other_id", "other_text")
    with_both_texts = salted_join(
        with_left_text,
        other_texts,
        ["other_id"],
        "doc_id",
        key_counts=pairs.groupBy("other_id").count(),
    )
    return verified(with_both_texts, similarity)
