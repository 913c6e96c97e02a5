"""Jobs that clean each source, join them into the customer master, and export its features."""

from pyspark.sql import DataFrame, SparkSession

from riskmill.operators import cleaning
from riskmill.operators.master import build_master
from riskmill.runtime import resolve_output_folder
from riskmill.schema import (
    APPLICATIONS,
    BATCH,
    CREDIT_HISTORY,
    DEMOGRAPHICS,
    EXPORTED_FEATURES,
    FINANCIALS,
    LOANS,
    require_columns,
)
from riskmill.sources.exports import read_csv_export, write_csv, write_table
from riskmill.sources.tables import read_source, read_sources


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the noise column from the applications and standardize the account status."""
    return cleaning.clean_applications(read_source(spark, data_dir, APPLICATIONS))


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse income, standardize employment type and impute missing employment length."""
    return cleaning.clean_demographics(
        read_source(spark, data_dir, DEMOGRAPHICS), [BATCH]
    )


def clean_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse financial amounts, writing rows with unparseable amounts to ``quarantine``."""
    accepted, quarantined = cleaning.clean_financials(
        read_source(spark, data_dir, FINANCIALS)
    )
    write_table(
        quarantined,
        f"{resolve_output_folder(spark, output_dir, 'clean_financials')}/quarantine",
    )
    return accepted


def clean_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize loan types and parse amounts, writing unparseable rows to ``quarantine``."""
    accepted, quarantined = cleaning.clean_loans(read_source(spark, data_dir, LOANS))
    write_table(
        quarantined,
        f"{resolve_output_folder(spark, output_dir, 'clean_loans')}/quarantine",
    )
    return accepted


def clean_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in credit bureau records with the exact median per batch."""
    return cleaning.clean_credit_history(
        read_source(spark, data_dir, CREDIT_HISTORY), [BATCH]
    )


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all six sources and join them on batch and customer."""
    return build_master(read_sources(spark, data_dir))


def feature_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the unencoded features as CSV partitioned by batch; return the data as read back."""
    folder = f"{resolve_output_folder(spark, output_dir, 'feature_export')}/features"
    features = exported_features(
        build_master(read_sources(spark, data_dir), EXPORTED_FEATURES)
    )
    write_csv(features, folder, partition_by=BATCH)
    # The batch is never null, but an empty-string partition value is read back as null.
    exported = read_csv_export(spark, folder, features.schema).fillna("", [BATCH])
    return exported.selectExpr(*features.columns)


def exported_features(master: DataFrame) -> DataFrame:
    """Select the batch and the feature CSV columns, which exclude the customer ID and label."""
    require_columns(master, EXPORTED_FEATURES, "The feature export")
    return master.selectExpr(BATCH, *EXPORTED_FEATURES)
