"""Mix data sources according to a curriculum, using only native Spark expressions.

Training runs from `progress` 0 to 1, and a *schedule* gives each source's `weight` at selected
points. Weights are linearly interpolated between points and constant outside them. The area under
that curve sets the source's share of the word budget, and the cumulative area gives how much of
that share is consumed by a given progress. Each source's documents are shuffled and repeated for
each epoch, and a document's `position` is the progress at which it is consumed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from vinledger.functions.columns import explode_variants, sum_where
from vinledger.llm.documents import DecisionTable, document_key, row_struct
from vinledger.llm.prefix_sums import with_total_before
from vinledger.llm.texts import word_count
from vinledger.operators.frames import expand_copies
from vinledger.operators.joins import balanced_join
from vinledger.sources.scratch import materialize


def source_key() -> Column:
    """Return `origin`, a null-safe join key for the row's source that sorts nulls last."""
    return struct(col("source").isNull().alias("unnamed"), "source").alias("origin")


def _item_key() -> Column:
    return struct(document_key(), xxhash64(source_key()).alias("origin")).alias("item")


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's total `area` and linear segments (`ramps`) with the area `before` each."""
    progress = col("progress").cast("double")
    weight = col("weight").cast("double")
    valid_points = schedule.filter(
        progress.between(0, 1) & (weight >= 0) & (weight < float("inf"))
    )
    points = valid_points.groupBy(source_key(), progress.alias("at")).agg(
        F.max(weight).alias("weight")
    )

    by_progress = Window.partitionBy("origin").orderBy("at")
    at, weight, next_at, next_weight = map(
        col, ("at", "weight", "next_at", "next_weight")
    )
    points = points.withColumns(
        {
            "lead_in": when(row_number().over(by_progress) == 1, at).otherwise(0.0),
            "next_at": lead(at, default=1.0).over(by_progress),
            "next_weight": coalesce(lead(weight).over(by_progress), weight),
        }
    )
    flat_segment = {"start": 0.0, "span": col("lead_in"), "low": weight, "high": weight}
    linear_segment = {
        "start": at,
        "span": next_at - at,
        "low": weight,
        "high": next_weight,
    }
    area = col("span") * (col("low") + col("high")) / 2
    ramps = points.select(
        "origin", explode_variants(flat_segment, linear_segment)
    ).withColumn("area", area)

    by_start = Window.partitionBy("origin").orderBy("start")
    preceding = by_start.rowsBetween(Window.unboundedPreceding, -1)
    area_before = coalesce(F.sum("area").over(preceding), lit(0.0))
    ramps = ramps.filter(col("area") > 0).withColumn("before", area_before)
    ramp = struct("start", "span", "low", "high", "before")
    return ramps.groupBy("origin").agg(
        F.max(col("before") + col("area")).alias("area"),
        sort_array(collect_list(ramp)).alias("ramps"),
    )


def _progress_at_area(area: Column, ramps: Column) -> Column:
    """Return the progress at which the cumulative area under `ramps` reaches `area`."""

    def solve_progress(ramp: Column) -> Column:
        remaining_area = area - ramp["before"]
        start_weight = ramp["low"]
        slope = (ramp["high"] - start_weight) / ramp["span"]
        # Solve start_weight * x + slope * x^2 / 2 = remaining_area in a form valid for zero slope.
        weight_at_root = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
        )
        return ramp["start"] + coalesce(
            try_divide(2 * remaining_area, start_weight + weight_at_root), lit(0.0)
        )

    started_ramps = F.filter(ramps, lambda ramp: ramp["before"] <= area)
    return least(transform(F.slice(started_ramps, -1, 1), solve_progress)[0], lit(1.0))


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate words in proportion to `area`, redistributing any excess over a source's capacity."""
    capacity = col("source_size") * max_epochs
    area = col("area")
    words_per_area, prev_num_capped = 0.0, None
    while True:
        is_capped = area * words_per_area >= capacity
        num_capped, total_words, capped_words, uncapped_area = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            sum_where(is_capped, "source_size"),
            sum_where(~is_capped, "area"),
        ).first()
        if num_capped == prev_num_capped or not uncapped_area:
            return sources.withColumn("target", least(area * words_per_area, capacity))
        remaining_words = budget * total_words - max_epochs * capped_words
        words_per_area = max(words_per_area, remaining_words / uncapped_area)
        prev_num_capped = num_capped


def _expand_sampled_rows(df: DataFrame, items: DataFrame, join_key: str) -> DataFrame:
    """Join `df` to `items` on `join_key`, returning each `row` and `item` once per `position`."""
    positions = DecisionTable(
        items.select(join_key, explode("positions").alias("position"))
    )
    return positions.attach_to(df, join_key).select("position", "item", "row")


def _rank_copies(df: DataFrame) -> DataFrame:
    """Add a `rank` by `item`, breaking ties by row content. Duplicates may span many tasks."""
    tiebreakers = {
        "variant": xxhash64(col("row").cast("string"), to_json("row")),
        "serial": monotonically_increasing_id(),
    }
    return with_total_before(
        materialize(df.withColumns(tiebreakers)), ["item", *tiebreakers], lit(1), "rank"
    )


@dataclass(frozen=True)
class Mix:
    """A curriculum's sampling plan for `docs`. `items` has each row's `positions`, one per epoch."""

    docs: DataFrame
    items: DataFrame

    def report(self) -> DataFrame:
        """Report the words sampled (`taken`) and `positions` per input row, in training order."""
        report_df = self.items.select(
            col("item.document.doc_id"),
            "size",
            "source_size",
            "target",
            (col("size") * F.size("positions")).alias("taken"),
            col("origin.source"),
            "positions",
        )
        return report_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")

    def documents(self) -> DataFrame:
        """Return the rows of `docs`, once per time they are sampled, range-sorted by position."""
        keyed = self.docs.select(_item_key(), row_struct())
        sampled = _expand_sampled_rows(
            keyed, self.items.filter(~col("repeated")), "item"
        )

        duplicates = self.items.filter("repeated")
        duplicate_keys = DecisionTable(
            duplicates.filter(col("copy") == 1).select("item")
        )
        if duplicate_keys.count:
            # Rank both sides by item so each row joins to the positions of exactly one copy.
            ranked_rows = _rank_copies(
                duplicate_keys.attach_to(keyed, "item", "left_semi")
            )
            ranked_items = with_total_before(
                duplicates, ["item", "copy"], lit(1), "rank"
            )
            sampled = sampled.unionByName(
                _expand_sampled_rows(ranked_rows, ranked_items, "rank")
            )
        return sampled.orderBy("position", "item").select("row.*")


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `docs` by `source`, given a schedule of `source`, `progress` and `weight`.

    The mix contains `budget` times the total word count, limited to `max_epochs` passes over
    each source. A document is sampled whole in each epoch where its midpoint falls within the
    source's target, so a source misses its target by at most half a document. The result is
    deterministic for the same rows and `seed`.

    Null is treated as its own source. Documents without words and sources without weight are
    not sampled. Duplicate rows (same id, text and source) are counted and sampled individually.
    Schedule points with a null or invalid progress or weight are ignored; at equal progress the
    highest weight is used. Other columns pass through, and empty input returns no rows.
    """
    sizes = docs.select(source_key(), _item_key(), word_count("text").alias("size"))
    items = materialize(sizes.groupBy(sizes.columns).agg(count("*").alias("copies")))
    item_words = col("size") * col("copies")

    # Use one evenly partitioned prefix sum over all sources, so a large source spans many tasks.
    shuffled = items.withColumn("lot", xxhash64("item", lit(seed)))
    with_offsets = materialize(
        with_total_before(shuffled, ["origin", "lot", "item"], item_words, "ahead")
    )
    source_stats = with_offsets.groupBy("origin").agg(
        F.sum(item_words).alias("source_size"), F.min("ahead").alias("queue_start")
    )
    sources = materialize(
        source_stats.join(_integrate_schedule(schedule), "origin", "left").fillna(
            {"area": 0}
        )
    )
    with_targets = balanced_join(
        with_offsets, _allocate_word_budget(sources, budget, max_epochs), "origin"
    )

    expanded = expand_copies(with_targets.withColumn("repeated", col("copies") > 1))
    size, target = col("size"), col("target")
    midpoint = col("ahead") - col("queue_start") + (col("copy") - 0.5) * size
    epoch_offsets = array(
        [midpoint + epoch * col("source_size") for epoch in range(max_epochs)]
    )
    positions = transform(
        F.filter(epoch_offsets, lambda offset: (offset < target) & (size > 0)),
        lambda offset: _progress_at_area(offset / target * col("area"), col("ramps")),
    )
    return Mix(docs, expanded.withColumn("positions", positions))


def sharpening_schedule(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Build a schedule whose source weights start equal and diverge linearly, averaging `weights`.

    Weights are assigned round-robin to the sources, in code point order with null last.
    """
    sources = docs.select(source_key()).distinct()
    ranked = with_total_before(sources, ["origin"], lit(1), "rank")
    mean_weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    start_weight = float(min(weights))
    endpoints = {"progress": 0.0, "weight": start_weight}, {
        "progress": 1.0,
        "weight": 2 * mean_weight - start_weight,
    }
    return ranked.select("origin.source", explode_variants(*endpoints))
