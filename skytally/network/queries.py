"""Entry points that run the network analyses on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from skytally.network import reach, structure
from skytally.sources.tables import read_table, read_tables


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network, weighted by flight count."""
    return structure.airport_pagerank(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network per year."""
    return structure.airline_network_components(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between any two airports on a single airline."""
    return structure.fewest_legs(*read_tables(spark, data_dir, "flights", "airports"))


def same_day_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports reachable from the busiest hub on each day, with their earliest arrival times."""
    return reach.same_day_reach(read_table(spark, data_dir, "flights"))
