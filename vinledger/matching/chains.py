"""Resolve company sales through their end buyers to a buyer with an email address.

Edges run from a document to its VINs and from a VIN to its end buyers' documents.
This keeps the graph no larger than the input tables, which buyer-to-buyer edges would not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from vinledger.functions.columns import ColumnOrName, is_true
from vinledger.functions.contacts import document_key, has_email
from vinledger.operators.frames import union_all
from vinledger.operators.graph import find_nearest_targets
from vinledger.operators.joins import balanced_join, semi_join
from vinledger.sources.scratch import materialize


def _node_id(node_type: str, key: ColumnOrName) -> Column:
    """Prefix the key with its node type so that VIN and document IDs cannot collide."""
    return concat(lit(f"{node_type} "), key).alias(node_type)


def _build_edges(df: DataFrame, src_col: str, dst_col: str, hops: int) -> DataFrame:
    return (
        df.select(src_col, dst_col, lit(hops)).toDF("node", "via", "distance").dropna()
    )


def _nearest_per_document(sales: DataFrame, end_buyers: DataFrame) -> DataFrame:
    """Return the nearest reachable buyer and its `hops` for each document with a path to one."""
    reachable = col("reachable")
    nearest = find_nearest_targets(
        edges=union_all(
            _build_edges(sales, "document", "vin", hops=1),
            _build_edges(end_buyers.filter(~reachable), "vin", "document", hops=0),
        ),
        exits=end_buyers.filter(reachable)
        .select("vin", "buyer_id")
        .toDF("node", "target"),
    )
    return nearest.select(
        col("node").alias("document"),
        col("distance").cast("int").alias("hops"),
        col("target").alias("reached_buyer_id"),
    )


def find_nearest_addresses(
    vehicles: DataFrame, buyers: DataFrame, deals: DataFrame
) -> DataFrame:
    """For each buyer with no email who transferred a vehicle, find the nearest buyer with one."""
    buyer_id = col("buyer_id")
    vin = _node_id("vin", "vin")
    document = _node_id("document", document_key())
    buyer_nodes = buyers.select(
        buyer_id, document, is_true(has_email()).alias("reachable")
    )
    unreachable = buyer_nodes.filter(~col("reachable"))
    deal_buyers = deals.select(vin, col("end_buyer_id").alias("buyer_id"))
    end_buyers = materialize(balanced_join(deal_buyers, buyer_nodes, "buyer_id"))

    # The min and max ID per VIN are enough to tell whether it went to anyone but a given buyer.
    vin_id_bounds = end_buyers.groupBy("vin").agg(
        F.min(buyer_id).alias("lowest"), F.max(buyer_id).alias("highest")
    )
    sales = balanced_join(vehicles.select(vin, document), vin_id_bounds, "vin")
    sales = materialize(semi_join(sales, unreachable, "document"))
    document_id_bounds = sales.groupBy("document").agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    resellers = balanced_join(unreachable, document_id_bounds, "document").filter(
        (col("lowest") != buyer_id) | (col("highest") != buyer_id)
    )

    nearest = balanced_join(
        resellers, _nearest_per_document(sales, end_buyers), "document", "left"
    )
    emails = buyers.select(buyer_id.alias("reached_buyer_id"), "email")
    return balanced_join(nearest, emails, "reached_buyer_id", "left").select(
        buyer_id, "hops", "reached_buyer_id", "email"
    )
