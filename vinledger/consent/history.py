"""Build an SCD Type 2 consent history per vehicle, as an audit trail of what was agreed when.

A placeholder VIN can have too many rows to sort in one task. To handle this skew, the feed
is range-partitioned into even slices by (VIN, arrival) and versions are built per slice.
Only the few VINs that span a slice boundary then need their partial versions merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
)

from vinledger.functions.columns import explode_variants
from vinledger.functions.feed import has_vin
from vinledger.operators.frames import union_all
from vinledger.operators.joins import balanced_join
from vinledger.operators.ordering import with_range_slices
from vinledger.schema import CONSENTS
from vinledger.sources.scratch import materialize


def _build_versions_per_slice(df: DataFrame) -> DataFrame:
    """Build each VIN's consent versions independently within each slice."""
    arrival_window = Window.partitionBy("vin", "slice").orderBy("arrived_at", "row_id")
    consents = col("consents")
    position = col("position")
    unbounded_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts_df = df.withColumns(
        {
            "starts": ~consents.eqNullSafe(lag(consents).over(arrival_window)),
            "position": row_number().over(arrival_window),
            "beyond": count("*").over(unbounded_window) + 1,
        }
    ).filter("starts")
    return version_starts_df.select(
        "vin",
        "slice",
        row_number().over(arrival_window).alias("version_no"),
        consents,
        col("arrived_at").alias("started_at"),
        lead("arrived_at").over(arrival_window).alias("ended_at"),
        (coalesce(lead(position).over(arrival_window), "beyond") - position).alias(
            "row_count"
        ),
    )


def _offsets(slice_versions_df: DataFrame) -> DataFrame:
    """Compute the offsets that convert per-slice version numbers to per-VIN version numbers."""
    vin_window = Window.partitionBy("vin").orderBy("slice")
    slices_df = slice_versions_df.groupBy("vin", "slice").agg(
        F.max("version_no").alias("versions"),
        min_by("consents", "version_no").alias("opening"),
        max_by("consents", "version_no").alias("closing"),
    )
    is_continuation = col("opening").eqNullSafe(lag("closing").over(vin_window))
    offset = F.sum("new_versions").over(vin_window) - col("versions")
    counts_df = slices_df.withColumn(
        "new_versions", col("versions") - is_continuation.cast("int")
    )
    return counts_df.select("vin", "slice", offset.cast("int").alias("offset"))


def _merge_slice_versions(slice_versions_df: DataFrame) -> DataFrame:
    """Renumber versions across slices, merging adjacent versions with identical consents."""
    global_version_no = col("version_no") + col("offset")
    version_cols = {name: col(name) for name in ("consents", "started_at", "row_count")}
    # Emit one row for the version itself and one with a candidate end time for the previous one.
    contributions = explode_variants(
        {"number": global_version_no, **version_cols},
        {"number": global_version_no - 1, "ended_at": col("started_at")},
    )
    return (
        balanced_join(slice_versions_df, _offsets(slice_versions_df), ["vin", "slice"])
        .select("vin", contributions)
        .filter(col("number") > 0)
        .groupBy("vin", col("number").alias("version_no"))
        .agg(
            F.max("consents").alias("consents"),
            F.min("started_at").alias("started_at"),
            F.min("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
        )
    )


def build_consent_versions(feed_df: DataFrame) -> DataFrame:
    """Collapse each VIN's consecutive rows with identical consents into one version row."""
    sort_cols = ("vin", "arrived_at", "row_id")
    filled_df = feed_df.filter(has_vin()).fillna("", list(CONSENTS))
    consents_df = filled_df.select(*sort_cols, struct(*CONSENTS).alias("consents"))
    slice_versions_df = materialize(
        _build_versions_per_slice(with_range_slices(consents_df, sort_cols))
    )

    # A VIN spanning slices is first in some slice, so at most one per partition is broadcast.
    boundary_vins_df = broadcast(
        slice_versions_df.groupBy("slice").agg(F.min("vin").alias("vin")).select("vin")
    )
    versions_df = union_all(
        slice_versions_df.join(boundary_vins_df, "vin", "left_anti"),
        _merge_slice_versions(
            slice_versions_df.join(boundary_vins_df, "vin", "left_semi")
        ),
    )
    return versions_df.select(
        "vin", "version_no", "consents.*", "started_at", "ended_at", "row_count"
    )
