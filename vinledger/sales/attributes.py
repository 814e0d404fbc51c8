"""Vehicle and buyer survey attributes that need more than a single column expression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vinledger.functions.buyers import is_business, phone_digits, classify_phones
from vinledger.functions.vehicles import fleet_flag, handover_attributes, survey_model
from vinledger.operators.joins import balanced_join
from vinledger.schema import DOCUMENT
from vinledger.sources.tables import listed


def cities_with_department(code_lists: DataFrame) -> DataFrame:
    """Return the `city_code` and `department_code` of cities with a known department."""
    cities = listed(code_lists, "city").withColumnRenamed(
        "parent_code", "department_code"
    )
    return cities.join(listed(code_lists, "department"), "department_code", "left_semi")


def with_phones(buyers: DataFrame) -> DataFrame:
    """Classify each buyer's phone numbers into `landline`, `mobile` and `mobile_dial`."""
    return (
        buyers.withColumns(phone_digits()).withColumns(classify_phones()).drop("phone")
    )


def with_survey_model(vehicles: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add the survey system's model name, dropping vehicles with an unknown model code."""
    model_name = survey_model(col("model")).alias("survey_model")
    return vehicles.join(
        listed(code_lists, "model").select("model_code", model_name), "model_code"
    )


def with_policy(vehicles: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Add each vehicle's fleet `policy` name, or null if its code is unknown."""
    return vehicles.join(
        listed(code_lists, "policy").drop("parent_code"), "policy_code", "left"
    )


def with_handover(vehicles: DataFrame, showrooms: DataFrame) -> DataFrame:
    """Add the handover-dependent attributes to every vehicle."""
    return vehicles.join(showrooms, "showroom_id", "left").withColumns(
        handover_attributes()
    )


def fleet_flags(
    vehicles: DataFrame, buyers: DataFrame, code_lists: DataFrame
) -> DataFrame:
    """Return the distinct `vin`, `buyer_id` and `fleet_flag` of all sales."""
    sales = vehicles.filter(col("vin").isNotNull()).select(
        "vin", *DOCUMENT, "policy_code"
    )
    buyer_types = buyers.select(
        *DOCUMENT, "buyer_id", is_business().alias("is_business")
    )
    flag = fleet_flag(col("policy"), col("is_business"))
    return (
        with_policy(balanced_join(sales.distinct(), buyer_types, DOCUMENT), code_lists)
        .select("vin", "buyer_id", flag.alias("fleet_flag"))
        .distinct()
    )
