"""Change history of person attributes. Both functions take all versions of all persons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from feedmirror.operators.history import build_validity_periods

MUTABLE_FIELDS = ("gn", "nm_f", "nm_i", "nm_o", "ad")


def build_address_history(versions: DataFrame) -> DataFrame:
    """Return the validity periods of each person's addresses. A null address does not close a period."""
    address_periods = build_validity_periods(
        versions.filter("ad IS NOT NULL"), ["nk"], ["ad"], "insert_date"
    )
    return address_periods.selectExpr(
        "nk", "version_no AS stay_no", "ad", "valid_from", "valid_to"
    )


def detect_field_changes(versions: DataFrame) -> DataFrame:
    """Return one row per field change, including name and number changes, which the delta's labels do not capture."""
    unpivoted = versions.unpivot(
        ["nk", "insert_date"], list(MUTABLE_FIELDS), "field", "value"
    ).dropna(subset="value")
    observations = unpivoted.groupBy("nk", "field", "insert_date").agg(
        F.min("value").alias("new_value")
    )
    field_window = Window.partitionBy("nk", "field").orderBy("insert_date")
    return observations.select(
        "nk",
        "field",
        "insert_date",
        lag("insert_date").over(field_window).alias("previous_date"),
        lag("new_value").over(field_window).alias("old_value"),
        "new_value",
    ).filter("old_value != new_value")
