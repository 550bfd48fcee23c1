"""Ingest raw string rows into a typed flights table, quarantining rows that fail to parse."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.text import empty_to_null, is_non_empty, try_parse
from skytally.schemas import FLIGHT_TYPES
from skytally.sources import files
from skytally.sources.outputs import new_version, write_and_read_back

# String column reused to hold a rejected row's JSON payload during the typed write.
_FAILURE_PAYLOAD_COLUMN = "cancellation_reason"


def cast_flight_columns(raw: DataFrame) -> DataFrame:
    """Cast the flight columns and add `failure`: null if valid, otherwise the raw row and its `failed_columns`.

    Empty strings become null, and null is always valid. Only the format is validated, not the range,
    so month 13 is accepted. Other columns pass through unchanged.
    """
    cast_types = {
        name: data_type
        for name, data_type in FLIGHT_TYPES.items()
        if data_type != "string"
    }
    parsed_values = F.struct(
        *(
            try_parse(F.col(name), data_type).alias(name)
            for name, data_type in cast_types.items()
        )
    )
    # The explode stops the optimizer from inlining the parse expressions into the checks. Duplicating
    # them pushes the generated code past the JVM's JIT size limit, making it four times slower.
    parsed = raw.withColumn("typed", F.explode(F.array(parsed_values)))

    failure_conditions = {
        name: is_non_empty(F.col(name)) & F.col("typed")[name].isNull()
        for name in cast_types
    }
    failed_columns = F.split(
        F.concat_ws(
            ",",
            *(
                F.when(condition, name)
                for name, condition in failure_conditions.items()
            ),
        ),
        ",",
    )
    has_failure = reduce(operator.or_, failure_conditions.values())
    failure = F.when(
        has_failure, F.struct(*raw.columns, failed_columns.alias("failed_columns"))
    )
    typed_columns = {
        name: F.col("typed")[name] if name in cast_types else empty_to_null(F.col(name))
        for name in FLIGHT_TYPES
    }
    return parsed.withColumns({**typed_columns, "failure": failure}).drop("typed")


def run_typed_ingest(raw: DataFrame, output: str) -> DataFrame:
    """Publish `flights`, partitioned by year, and `quarantine`, then read back and return the flights.

    The input is read and parsed once, without a shuffle: a single partitioned write separates accepted
    from rejected rows. The accepted partition is then moved into place, and only rejected rows are reread.
    """
    spark = raw.sparkSession
    typed = cast_flight_columns(raw)
    is_valid = F.col("failure").isNull()
    payload = F.when(is_valid, F.col(_FAILURE_PAYLOAD_COLUMN)).otherwise(
        F.to_json("failure")
    )
    staging_rows = typed.withColumns(
        {
            _FAILURE_PAYLOAD_COLUMN: payload,
            "year": F.when(is_valid, F.col("year")),
            "accepted": is_valid,
        }
    )
    with new_version(spark, output) as version_dir:
        parsed = write_and_read_back(
            staging_rows.drop("failure"), f"{version_dir}/parsed", ["accepted", "year"]
        )
        failure = F.from_json(
            _FAILURE_PAYLOAD_COLUMN, typed.schema["failure"].dataType
        ).alias("failure")
        parsed.filter(~F.col("accepted")).select(failure).select(
            "failure.*"
        ).write.parquet(f"{version_dir}/quarantine")
        files.make_folder(spark, f"{version_dir}/parsed/accepted=true")
        files.move(
            spark, f"{version_dir}/parsed/accepted=true", f"{version_dir}/flights"
        )
    schema = typed.drop("failure").schema
    return (
        spark.read.schema(schema).parquet(f"{version_dir}/flights").select(schema.names)
    )
