"""Parse bronze rows with JSON row images into typed change records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import all_not_null, is_one_of
from changemill.operators.payload import extract_typed_field, with_parsed_json
from changemill.spec import (
    CHANGE_HEADER,
    OPS,
    POSITION_COLUMNS,
    TableSpec,
    to_ddl,
    get_common_keys,
    get_union_fields,
)


def image_json() -> Column:
    """Select the after image, or the before image for deletes, which have no after image to identify the row."""
    return F.expr("IF(op = 'd', before_json, after_json)")


def is_from_tables(specs: Sequence[TableSpec]) -> Column:
    """Check whether a row's ``source_table`` is one of the given tables."""
    return is_one_of("source_table", (spec.name for spec in specs))


def is_valid_change(specs: Sequence[TableSpec]) -> Column:
    """Check whether a bronze row has a declared table, a known operation and a non-null log position."""
    return is_from_tables(specs) & is_one_of("op", OPS) & all_not_null(POSITION_COLUMNS)


def flatten(
    bronze: DataFrame, specs: Sequence[TableSpec], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse each bronze row of the given tables into a typed change, in a single pass and without validation.

    The output columns are ``source_table``, ``op``, ``ts_ms``, ``lsn``, the declared fields of all the tables, and
    ``keep``, which may reference the bronze columns and ``image_json``. A field is null if it is missing, has the
    wrong type or belongs to another table.
    """
    return _parse_changes(bronze.filter(is_from_tables(specs)), specs, keep)


def get_valid_changes(
    bronze: DataFrame, specs: Sequence[TableSpec], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Parse the valid bronze rows into typed changes."""
    return _parse_changes(bronze.filter(is_valid_change(specs)), specs, keep)


def get_keyed_changes(
    bronze: DataFrame, specs: Sequence[TableSpec], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the valid typed changes whose key columns are all non-null."""
    return get_valid_changes(bronze, specs, keep).filter(
        all_not_null(get_common_keys(specs))
    )


def get_change_keys(
    bronze: DataFrame, specs: Sequence[TableSpec], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the same changes as ``get_keyed_changes``, parsing only the key fields."""
    return get_keyed_changes(bronze, [spec.only_keys() for spec in specs], keep)


def _parse_changes(
    bronze: DataFrame, specs: Sequence[TableSpec], keep: Sequence[Column | str]
) -> DataFrame:
    fields = get_union_fields(specs)

    def build_field_column(name: str) -> Column:
        value = extract_typed_field("_image", "image_json", name, fields[name])
        matching_specs = [spec for spec in specs if name in spec.fields]
        return (
            value
            if len(matching_specs) == len(specs)
            else F.when(is_from_tables(matching_specs), value)
        ).alias(name)

    parsed = with_parsed_json(
        bronze.withColumn("image_json", image_json()),
        "_image",
        "image_json",
        f"struct<{to_ddl(fields)}>",
    )
    return parsed.select(
        "source_table", *CHANGE_HEADER, *map(build_field_column, fields), *keep
    )
