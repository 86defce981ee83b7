"""Summaries of the validation errors that exclude records from the curated layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.functions.measures import ratio
from coverlake.layers.validated import ERROR_SEPARATOR

# Error code for a record that failed no checks but is missing the input needed to evaluate one.
UNDECIDED = "UNDECIDED"


def error_summary(validated_df: DataFrame) -> DataFrame:
    """Summarise validation results by ``error_code``.

    Returns the number of records with each code, the number with only that code, and the
    fraction of all records that have the code.
    """
    errors = F.col("validation_errors")
    error_codes = F.when(errors != "", errors).when(
        F.col("is_valid_record").isNull(), UNDECIDED
    )
    combinations = validated_df.groupBy(error_codes.alias("errors")).count()
    # There are few error code combinations, so they can be collected into one row with the total.
    summary_df = combinations.agg(
        F.sum("count").alias("all_records"),
        F.collect_list(F.struct("errors", "count")).alias("combinations"),
    )
    record_count = F.col("count")
    code = F.col("error_code")
    return (
        summary_df.select("all_records", F.inline("combinations"))
        .withColumn("error_code", F.explode(F.split("errors", f"[{ERROR_SEPARATOR}]")))
        .groupBy(code)
        .agg(
            F.sum(record_count).alias("record_count"),
            F.sum(F.when(F.col("errors") == code, record_count).otherwise(0)).alias(
                "sole_count"
            ),
            ratio(F.sum(record_count), F.max("all_records")).alias("record_share"),
        )
    )
