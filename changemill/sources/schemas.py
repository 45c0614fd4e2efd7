"""Helpers for building DataFrames that match a declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from changemill.spec import to_ddl


def conform_to_schema(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select the declared columns and cast them to their types, so all of a table's files share one schema."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in fields.items()
        )
    )


def create_empty_df(spark: SparkSession, fields: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty and can prune from joins and unions."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{to_ddl(fields)}>>)) WHERE false"
    )
