"""Approximate queries. See `vinledger.catalog` for their common arguments."""

from pyspark.sql import DataFrame, SparkSession

from vinledger.sketches import bloom, counts
from vinledger.sources.store import Store
from vinledger.sources.tables import Source, open_tables


def approx_dealer_reach(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct vehicles and mobile numbers per dealer, with about 1% error.

    Publishes sketches per dealer and month as `reach_summaries`. The monthly counts, dealer
    totals and grand total are all derived from those sketches.
    """
    summaries = counts.reach_summaries(open_tables(spark, source).feed_rows)
    return counts.estimate_reach(
        Store(spark, out_dir).replace("reach_summaries", summaries)
    )


def approx_load_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the load delay of delivery confirmations, which the release window must allow for.

    Returns one row per load month, with the median, 90th and 99th percentiles in hours.
    """
    return counts.estimate_load_delay_quantiles(open_tables(spark, source).deliveries)


def approx_frequent_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Find mobile numbers that appear in at least 0.2% of the feed rows with a mobile number.

    Numbers this frequent are unlikely to belong to a single buyer.
    """
    return counts.find_frequent_phones(open_tables(spark, source).feed_rows)


def approx_delivery_screen(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Identify unconfirmed feed VINs with a Bloom filter instead of joining the confirmations.

    Returns one row per feed VIN; `maybe_delivered` has no false negatives. The filter is
    published as `delivery_filter` for later runs to probe.
    """
    tables = open_tables(spark, source)
    bloom_filter = Store(spark, out_dir).replace(
        "delivery_filter", bloom.build_bloom_filter(tables.deliveries)
    )
    vins = tables.feed_rows.select("vin").dropna().distinct()
    return bloom.probe_bloom_filter(vins, bloom_filter, "maybe_delivered")


def approx_source_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate VIN overlap between the four source systems without shuffling their rows.

    Returns one row per pair of tables, with the estimated distinct VINs in each and in both.
    """
    tables = open_tables(spark, source)
    return counts.estimate_vin_overlaps(
        deliveries=tables.deliveries,
        feed_ledger=tables.ledger,
        feed_rows=tables.feed_rows,
        vehicles=tables.vehicles,
    )
