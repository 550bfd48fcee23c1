"""Entry points that run the data quality audits on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skytally.quality import codes, deliveries, flights
from skytally.sources.tables import read_table, read_tables


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and per-line field counts of each archived CSV file."""
    return deliveries.audit_files(read_table(spark, data_dir, "flight_lines"))


def raw_value_validation(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return the raw values that the reports would reject or skip; raise on a fatal value if `strict`."""
    return deliveries.validate_raw_values(
        read_table(spark, data_dir, "flights_raw"), strict
    )


def lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate both lookup tables to one name per code and flag conflicting names."""
    return codes.find_lookup_conflicts(
        *read_tables(spark, data_dir, "airlines", "airports")
    )


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes missing from the lookup tables, with flight counts and a suggested correction."""
    return codes.unmatched_codes(
        *read_tables(spark, data_dir, "flights", "airlines", "airports")
    )


def recovered_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the airport for each unmatched airport code from the flight numbers that use it."""
    return codes.recover_airport_codes(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def lookup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's flight count with its published total."""
    return codes.reconcile_traffic(
        *read_tables(spark, data_dir, "flights", "airlines", "airports")
    )


def rule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the raw and warehouse rules per airline and year."""
    return flights.reconcile_rules(read_table(spark, data_dir, "flights"))


def flight_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed rows with inconsistent values, missing codes or an invalid period, per airline."""
    return flights.audit_consistency(read_table(spark, data_dir, "flights"))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's data completeness 1, 7, 30 and 90 days after month end."""
    return flights.compute_reporting_lag(read_table(spark, data_dir, "flights"))
