"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), with built-in functions only.

Of all sampling rates that give every source its target number of words and take no document more than
``max_copies`` times, those closest in relative entropy to the base rates are

    rate = min(max_copies, base_rate * exp(tilt * size))

with one ``tilt`` per source, the multiplier of its constraint. Newton's method finds the tilts on the convex
dual; each step is one aggregation over the corpus. Sources may be as many, and as uneven, as documents.

Rounding a long document's rate can leave its source far from the target. Such a source tries every rounding of
its longest documents, and then balances its shorter ones anew to what is still missing.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    log,
    md5,
    min_by,
    nvl,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from formcast.llm.documents import deduplicate_by_doc_id, extract_words
from formcast.llm.joins import join_doc_column, broadcast_if_small, salted_join
from formcast.llm.ordering import with_exclusive_prefix_sum
from formcast.session import materialize_scratch_table

type Weights = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` to a frame with one row per ``source`` and its ``source_size``."""

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200

# A source is on target within this share of it, or within one word.
_GAP_TOLERANCE = 0.005
_MAX_EXHAUSTIVE_SEARCH_DOCS = 10

_SAMPLING_ORDER = ("source_key", "turn", "doc_id")

_SOURCES_PER_TASK = 20_000


class _SourceFrameHelper(NamedTuple):
    """Stores and joins frames that have one row for each of ``count`` sources."""

    count: int

    def store(self, rows: DataFrame) -> DataFrame:
        return materialize_scratch_table(
            rows.coalesce(self.count // _SOURCES_PER_TASK + 1)
        )

    def join(
        self, rows: DataFrame, stored: DataFrame, spread_by: str = "doc_id"
    ) -> DataFrame:
        """Left-join by broadcast if one task holds all sources, and otherwise with the large sources salted."""
        if self.count < _SOURCES_PER_TASK:
            return rows.join(broadcast(stored), "source_key", "left")
        return salted_join(rows, stored, ["source_key"], spread_by, "left")


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Weigh the sources by ``cycle`` again and again, in order of code points with the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", col("source").isNull())
        ranked = with_exclusive_prefix_sum(
            flagged, ["unnamed", "source"], lit(1), "rank"
        )
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col("rank") % len(cycle)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("unnamed", "rank")

    return weigh


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    base_rate: Column | None = None,
) -> DataFrame:
    """Decide how often each document is taken so that sources share ``volume`` times all words by weight.

    No target exceeds ``max_copies`` times its source's size; the excess goes to the other sources. Returns
    ``doc_id, source, size, source_size, target, rate, copies``, where ``copies`` is the rate rounded up or down.
    ``base_rate``, such as a quality score, favours some documents within each source; null counts as 1.

    The null source is a source of its own, and one whose weight is null or not positive gets nothing. A null
    or empty text has size 0 and no copies. Rows without a ``doc_id`` are left out and rows that share one count
    once. Ties go by a hash of ``doc_id``, so runs agree. Other columns are ignored; no rows give no rows.
    """
    base = greatest(coalesce(lit(base_rate).cast("double"), lit(1.0)), lit(1e-9))
    docs = deduplicate_by_doc_id(
        docs.select("doc_id", "text", col("source").cast("string"), base.alias("base"))
    )
    sized = materialize_scratch_table(
        docs.select(
            col("doc_id").cast("long"),
            "source",
            md5(to_json(struct("source"))).alias("source_key"),
            F.size(extract_words(col("text"))).cast("long").alias("size"),
            "base",
        )
    )
    sources = materialize_scratch_table(
        sized.groupBy("source_key", "source").agg(*_source_aggregates())
    )
    per_source = _SourceFrameHelper(sources.count())
    targets = _compute_capped_targets(
        per_source.store(weights(sources)), volume, max_copies
    ).drop("source")
    copies = per_source.join(
        _balance_to_targets(sized, targets, max_copies, per_source), targets
    )
    return copies.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def resample_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Each document with all its columns, as many times as ``mix_sources`` takes it."""
    docs, copies = join_doc_column(
        deduplicate_by_doc_id(docs),
        broadcast_if_small(materialize_scratch_table(mix["doc_id", "copies"])),
        "copies",
    )
    return docs.withColumn(
        copies, explode(array_repeat(lit(0), col(copies).cast("int")))
    ).drop(copies)


def _source_aggregates() -> list[Column]:
    return [
        F.sum("size").alias("source_size"),
        F.min("base").alias("least_base"),
        F.max("base").alias("most_base"),
    ]


def _balance_to_targets(
    sized: DataFrame,
    targets: DataFrame,
    max_copies: int,
    per_source: _SourceFrameHelper,
) -> DataFrame:
    """Add each document's ``rate`` and ``copies``.

    Where a gap to the target remains, the documents that are no longer than it are balanced again. Rounding
    misses by at most half a document, so their greatest size halves from pass to pass.
    """
    size = col("size")
    gap = col("gap")
    taken = F.sum(col("copies") * col("size"))
    targets = targets.withColumn(
        "slack", greatest(_GAP_TOLERANCE * col("target"), lit(1.0))
    )

    def gaps_of(rounded: DataFrame) -> DataFrame:
        reached = (
            rounded.groupBy("source_key")
            .agg(taken.alias("taken"))
            .join(targets, "source_key")
        )
        gaps = reached.select(
            "source_key", "slack", (col("target") - col("taken")).alias("gap")
        )
        return per_source.store(gaps.filter(F.abs(gap) > col("slack")))

    settled = []
    while True:
        tilts = _solve_tilts(sized, targets, max_copies, per_source)
        rounded = _round_rates_to_copies(
            per_source.join(sized, tilts).withColumn(
                "rate", _sampling_rate(max_copies)
            ),
            per_source,
        )
        rounded = materialize_scratch_table(
            rounded.select(*sized.columns, "rate", "copies")
        )
        if (gaps := gaps_of(rounded)).isEmpty():
            break
        rounded = materialize_scratch_table(
            _reround_longest_documents(rounded, gaps, per_source)
        )
        with_gaps = per_source.join(rounded, gaps_of(rounded))
        reopened = size.between(1, nvl(F.abs(gap), lit(0)))
        if (shorter := materialize_scratch_table(with_gaps.filter(reopened))).isEmpty():
            break
        settled.append(with_gaps.filter(~reopened).select(*rounded.columns))
        reachable = least(
            greatest(taken + gap, lit(0.0)), max_copies * F.sum(size)
        ).alias("target")
        targets = per_source.store(
            shorter.groupBy("source_key", "slack", "gap").agg(
                *_source_aggregates(), reachable
            )
        )
        sized = shorter.select(*sized.columns)
    return reduce(DataFrame.unionByName, settled, rounded)


def _reround_longest_documents(
    rounded: DataFrame, gaps: DataFrame, per_source: _SourceFrameHelper
) -> DataFrame:
    """Of all ways to round each source's few longest documents, take the one that best closes its gap."""
    rate, options = col("rate"), col("options")
    other_way = when(col("copies") > rate, -1).otherwise(1).alias("change")
    place = row_number().over(
        Window.partitionBy("source_key").orderBy(desc("size"), "doc_id")
    )
    longest = rounded.filter(rate != floor(rate)).withColumn("place", place)
    listed = sort_array(collect_list(struct("doc_id", "size", other_way))).alias(
        "options"
    )
    longest = (
        longest.filter(col("place") <= _MAX_EXHAUSTIVE_SEARCH_DOCS)
        .groupBy("source_key")
        .agg(listed)
    )

    def changed(choice: Column) -> Column:
        return F.filter(options, lambda _, number: getbit(choice, number) == 1)

    def outcome(choice: Column) -> Column:
        gap = aggregate(
            changed(choice),
            col("gap"),
            lambda gap, option: gap - option["change"] * option["size"],
        )
        return struct(F.abs(gap), bit_count(choice), choice.alias("choice"))

    choices = sequence(lit(0), F.pow(2, F.size(options)).cast("int") - 1)
    best = longest.join(gaps, "source_key").withColumn(
        "best", array_min(transform(choices, outcome))["choice"]
    )
    changes = materialize_scratch_table(
        best.select(inline(changed(col("best")))).drop("size")
    )
    copies = col("copies") + nvl("change", lit(0))
    return (
        rounded.join(broadcast_if_small(changes), "doc_id", "left")
        .withColumn("copies", copies)
        .drop("change")
    )


def _compute_capped_targets(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not yet full take up the rest."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    most = max_copies * col("source_size")
    level = 0.0
    while True:
        full = most <= level * weight
        words, full_words, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(full, most).otherwise(0)),
            F.sum(when(~full, weight)),
        ).first()
        if (
            not open_weight
            or (raised := (volume * words - full_words) / open_weight) <= level
        ):
            return sources.withColumn("target", least(most, level * weight))
        level = raised


def _sampling_rate(max_copies: int) -> Column:
    size, target = col("size"), col("target")
    return (
        when((size == 0) | (target <= 0), 0.0)
        .when(target >= max_copies * col("source_size"), float(max_copies))
        .otherwise(least(col("base") * exp(col("tilt") * size), lit(float(max_copies))))
    )


def _solve_tilts(
    sized: DataFrame,
    targets: DataFrame,
    max_copies: int,
    per_source: _SourceFrameHelper,
) -> DataFrame:
    """Newton's method for all sources at once; the Hessian is diagonal because a document has one source.

    The cap bends the dual, so each source keeps an interval around its tilt and halves it whenever a step
    would leave it. Sums are taken in decimals, whose result does not depend on the order of the rows.
    """
    size = col("size")
    rate = _sampling_rate(max_copies)
    tilt = col("tilt")
    target = col("target")
    alike = materialize_scratch_table(
        sized.groupBy("source_key", "size", "base").count()
    )
    # Beyond these tilts even a one-word document would be taken less, or more, than the source's mean rate.
    mean_rate = try_divide(target, col("source_size"))
    state = targets.select(
        "source_key",
        "source_size",
        "target",
        lit(0.0).alias("tilt"),
        (least(log(mean_rate / col("most_base")), lit(0.0)) - 1).alias("low"),
        (greatest(log(mean_rate / col("least_base")), lit(0.0)) + 1).alias("high"),
    )
    words = col("count") * size * rate
    gradient = F.sum(words.cast("decimal(38, 9)")).cast("double") - target
    curvature = F.sum(
        when(rate < max_copies, words * size).cast("decimal(38, 9)")
    ).cast("double")
    settled = F.abs("gradient") <= _TOLERANCE * greatest(target, lit(1.0))
    low = when(col("gradient") < 0, tilt).otherwise(col("low"))
    high = when(col("gradient") > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide("gradient", "curvature")
    stepped = (
        when(settled, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(_MAX_NEWTON_STEPS):
        slopes = (
            per_source.join(alike, state, spread_by="size")
            .groupBy(*state.columns)
            .agg(gradient.alias("gradient"), curvature.alias("curvature"))
            .observe(progress := Observation(), count_if(~settled).alias("unsettled"))
        )
        moved = slopes.withColumns({"tilt": stepped, "low": low, "high": high})
        state = per_source.store(moved.select(*state.columns))
        if not per_source.count or not progress.get["unsettled"]:
            return state.drop("low", "high")
    raise ArithmeticError(
        f"The sampling rates did not settle in {_MAX_NEWTON_STEPS} steps."
    )


def _round_rates_to_copies(
    rated: DataFrame, per_source: _SourceFrameHelper
) -> DataFrame:
    """Take the whole part of each rate, and one more copy in Pareto order (Rosén, 1997) while the target allows."""
    size, whole = col("size"), floor("rate")
    chance = col("rate") - whole
    draw = (pmod(xxhash64("doc_id", lit("copies")), lit(1 << 40)) + 0.5) / (1 << 40)
    waits = chance > 0
    turn = when(waits, log(draw / (1 - draw)) - log(chance / (1 - chance)))
    rated = materialize_scratch_table(rated.withColumn("turn", turn))
    queue = materialize_scratch_table(
        with_exclusive_prefix_sum(
            rated, _SAMPLING_ORDER, when(waits, size).otherwise(0), "before"
        )
    )

    limit = F.min("before") + floor(F.max("target") + 0.5) - F.sum(whole * size)
    limits = per_source.store(queue.groupBy("source_key").agg(limit.alias("limit")))
    queue = per_source.join(queue, limits).withColumn(
        "room", col("limit") - col("before")
    )
    fits = size <= col("room")
    top_ups = _select_top_up_ids(queue.filter(waits & ~fits), per_source).withColumn(
        "topped_up", lit(True)
    )
    copies = whole + when(waits & (fits | col("topped_up")), 1).otherwise(0)
    return queue.join(broadcast_if_small(top_ups), "doc_id", "left").withColumn(
        "copies", copies
    )


def _select_top_up_ids(
    left_over: DataFrame, per_source: _SourceFrameHelper
) -> DataFrame:
    """The ids of the documents that fill the room which a source's first misfit leaves.

    Every document that fits when its turn comes is taken. A pass sets aside those larger than the room and takes
    the others up to the next misfit, so at least one. When none fits any more, the smallest of all the rest is
    taken too if that brings the source nearer its target.
    """
    size, room = col("size"), col("room")
    fits = col("before") - col("start") + size <= room
    rooms = per_source.store(
        left_over.groupBy("source_key").agg(F.max(room).alias("room"))
    )
    left_over = left_over.select(*_SAMPLING_ORDER, "size")
    waiting = left_over
    taken = left_over.select("doc_id").limit(0)
    while not (
        waiting := materialize_scratch_table(
            per_source.join(waiting, rooms).filter(size <= room)
        )
    ).isEmpty():
        queue = materialize_scratch_table(
            with_exclusive_prefix_sum(waiting, _SAMPLING_ORDER, size, "before")
        )
        starts = per_source.store(
            queue.groupBy("source_key").agg(F.min("before").alias("start"))
        )
        queue = per_source.join(queue, starts)
        used = queue.filter(fits).select("source_key", (-size).alias("room"))
        rooms = per_source.store(
            rooms.unionByName(used).groupBy("source_key").agg(F.sum(room).alias("room"))
        )
        taken = taken.unionByName(queue.filter(fits).select("doc_id"))
        waiting = queue.filter(~fits).select(*left_over.columns)

    taken = materialize_scratch_table(taken)
    nearer = (
        per_source.join(left_over, rooms)
        .filter(size < 2 * room)
        .join(taken, "doc_id", "left_anti")
    )
    nearest = nearer.groupBy("source_key").agg(
        min_by("doc_id", struct("size", "doc_id")).alias("doc_id")
    )
    return materialize_scratch_table(taken.unionByName(nearest.select("doc_id")))
