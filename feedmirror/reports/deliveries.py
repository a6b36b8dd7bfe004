"""File delivery reports. Each takes a DataFrame with `file_name`, `arrived_at` and `content` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from feedmirror.functions import file_names
from feedmirror.functions.dates import (
    BUSINESS_TIMEZONE,
    to_local_date,
    local_stamp,
    format_date_token,
)
from feedmirror.operators.joins import look_up
from feedmirror.operators.records import with_fault
from feedmirror.runs import date_range, days_before
from feedmirror.session import select_constants, materialize, small_arrow_batches
from feedmirror.sources.drop_folder import with_checksum, with_size
from feedmirror.sources.xml_records import read_xml_records

RETENTION_DAYS = 7


def build_manifest(files: DataFrame, load_date: str) -> DataFrame:
    """List each file with its action for the given load date: `load`, `fetch_only`, `expire` or `skip`."""
    is_expired = file_names.is_feed_file() & (
        file_names.file_date() == days_before(load_date, RETENTION_DAYS)
    )
    action = (
        when(file_names.is_in_load_range(load_date, load_date), "load")
        .when(
            file_names.is_in_load_range(
                load_date, load_date, file_names.FETCH_ONLY_PREFIXES
            ),
            "fetch_only",
        )
        .when(is_expired, "expire")
        .otherwise("skip")
    )
    return with_size(files).select(
        "file_name",
        file_names.prefix().alias("prefix"),
        file_names.file_date().cast("string").alias("file_date"),
        file_names.source_label().alias("table_name"),
        "n_bytes",
        action.alias("action"),
    )


def flag_redeliveries(files: DataFrame) -> DataFrame:
    """Compute each file's checksum and flag content that was already delivered under another name."""
    # The checksums are used twice, so materialize them to read and hash the contents only once.
    checksums = materialize(
        with_checksum(files).select("file_name", "arrived_at", "hash_table")
    )
    first_deliveries = checksums.groupBy("hash_table").agg(
        count("*").alias("n_copies"),
        min_by("file_name", struct("arrived_at", "file_name")).alias("first_file"),
    )
    return look_up(checksums, first_deliveries, ["hash_table"]).selectExpr(
        "file_name",
        "hash_table",
        "n_copies",
        "first_file",
        "file_name != first_file AS is_redelivery",
    )


def validate_batches(files: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Validate the batch for each load date in the range, reporting `ok` or the reason it would fail to load."""
    batch_files = files.filter(file_names.is_in_load_range(start_date, end_date))
    records = with_fault(
        read_xml_records(
            batch_files.select(file_names.load_date().alias("load_date"), "content")
        )
    )
    counts = records.groupBy("load_date").agg(
        expr("count_if(coalesce(record_no, 1) = 1) AS n_files"),
        expr("count_if(NOT well_formed) AS n_malformed"),
        expr("count(record_no) AS n_records"),
        expr("count_if(well_formed AND fault IS NOT NULL) AS n_invalid"),
    )
    with small_arrow_batches(files.sparkSession):
        counts = materialize(counts)
    date_spine = select_constants(
        files.sparkSession, explode(lit(date_range(start_date, end_date)))
    )
    status = (
        when(col("n_files") == 0, "no_files")
        .when(col("n_malformed") > 0, "malformed_file")
        .when(col("n_invalid") > 0, "invalid_record")
        .otherwise("ok")
    )
    return (
        date_spine.toDF("load_date")
        .join(counts, "load_date", "left")
        .fillna(0)
        .withColumn("verdict", status)
    )


def flag_late_deliveries(
    files: DataFrame, timezone: str = BUSINESS_TIMEZONE
) -> DataFrame:
    """Report each file's local arrival time and flag files that arrived too late for their scheduled load."""
    arrival_date = to_local_date("arrived_at", timezone)
    file_date = file_names.file_date()
    lag_days = datediff(arrival_date, file_date)
    return files.select(
        "file_name",
        local_stamp("arrived_at", timezone).alias("local_stamp"),
        arrival_date.cast("string").alias("local_date"),
        format_date_token(date_sub(arrival_date, 1)).alias("yesterday_token"),
        format_date_token(date_sub(arrival_date, RETENTION_DAYS)).alias(
            "week_ago_token"
        ),
        file_date.cast("string").alias("file_date"),
        lag_days.alias("lag_days"),
        (lag_days > 1).alias("too_late"),
    )


def find_missing_days(files: DataFrame) -> DataFrame:
    """Find each sender's missing file dates, from its first file to the latest file across all senders."""
    feed_files = files.filter(file_names.is_feed_file())
    delivered = feed_files.select(
        file_names.sender().alias("sender"), file_names.file_date().alias("day")
    ).distinct()
    end_date_exclusive = delivered.select(date_add(F.max("day"), 1)).scalar()
    next_day = lead("day").over(Window.partitionBy("sender").orderBy("day"))
    return (
        delivered.withColumn("next_day", next_day)
        .withColumn("next_day", coalesce("next_day", end_date_exclusive))
        .filter("datediff(next_day, day) > 1")
        .selectExpr(
            "sender",
            "day",
            "explode(sequence(1, datediff(next_day, day) - 1)) AS days_later",
        )
        .selectExpr(
            "sender",
            "string(date_add(day, days_later)) AS missing_date",
            "string(day) AS last_delivered",
        )
    )
