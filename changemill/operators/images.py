"""Comparison of two JSON row images by the typed values of their table's declared fields."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.functions.columns import case_by_source_table
from changemill.operators.payload import extract_typed_field, with_parsed_json
from changemill.spec import TableSpec, to_ddl, get_union_fields


class RowImageComparison:
    """Compare row images from multiple tables, identified by ``source_table``, on all fields except ``ignore``."""

    def __init__(
        self, specs: Sequence[TableSpec], ignore: Collection[str] = ()
    ) -> None:
        self.specs = specs
        self.fields = {
            name: dtype
            for name, dtype in get_union_fields(specs).items()
            if name not in ignore
        }

    def with_images(self, df: DataFrame, old: str, new: str) -> DataFrame:
        """Parse two JSON columns into ``old`` and ``new`` structs, each null if its input is not a JSON object."""
        parsed, images = df, []
        for side, json_col in (("old", old), ("new", new)):
            parsed = with_parsed_json(
                parsed, f"_{side}", json_col, f"struct<{to_ddl(self.fields)}>"
            )
            fields = (
                extract_typed_field(f"_{side}", json_col, name, dtype).alias(name)
                for name, dtype in self.fields.items()
            )
            images.append(
                F.when(F.isnotnull(f"_{side}"), F.struct(*fields)).alias(side)
            )
        # As in `with_parsed_json`, the generator prevents downstream filters from recomputing the images.
        return parsed.select(*df.columns, F.inline(F.array(F.struct(*images))))

    def differing(self) -> Column:
        """Return the comma-separated names of the source table's fields that differ between ``old`` and ``new``."""

        def list_changed_fields(spec: TableSpec) -> Column:
            compared_fields = (name for name in spec.fields if name in self.fields)
            diff_sql = ", ".join(
                f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
                for name in compared_fields
            )
            return F.expr(f"concat_ws(',', {diff_sql})")

        return case_by_source_table(
            {spec.name: list_changed_fields(spec) for spec in self.specs}
        )
