"""Reshaping nested export data: exploding records, naming positions, flattening metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.functions.cells import cell, struct_field, typed_cell


@dataclass(frozen=True)
class Field:
    """One positional field: record position, output column name and Spark type name."""

    position: int
    name: str
    data_type: str = "string"


def records_explode(df: DataFrame, array_column: str = "data", *, keep: Sequence[str] = (),
                    record: str = "record", position: str | None = None) -> DataFrame:
    """One row per element of ``array_column``.

    A NULL or empty array emits no row; a NULL element emits a row with a NULL ``record``.
    ``position`` names an optional 1-based element-number column.
    """
    if position is None:
        return df.select(*keep, F.explode(array_column).alias(record))
    return (df.select(*keep, F.posexplode(array_column).alias("_pos", record))
              .withColumn(position, (F.col("_pos") + 1).cast("int"))
              .drop("_pos"))


def positional_columns(fields: Sequence[Field], record: str = "record") -> list:
    """Typed columns for ``fields`` read from the array column ``record``."""
    return [typed_cell(cell(record, f.position), f.data_type).alias(f.name) for f in fields]


def positional_project(df: DataFrame, fields: Sequence[Field], record: str = "record",
                       keep: Sequence[str] = ()) -> DataFrame:
    """Turn chosen array positions into named, typed columns (missing positions give NULL)."""
    return df.select(*keep, *positional_columns(fields, record))


def positional_project_by_names(df: DataFrame, names: Sequence[str], record: str = "record",
                                keep: Sequence[str] = ()) -> DataFrame:
    """Name positions 0..n-1 from ``names`` without casting; later positions are ignored."""
    return positional_project(df, [Field(i, n) for i, n in enumerate(names)], record, keep)


def metadata_expand(df: DataFrame, struct_path: str = "meta.view") -> DataFrame:
    """One column per child of the struct at ``struct_path`` (one level only)."""
    return df.select(f"{struct_path}.*")


def payload_select(df: DataFrame, column: str = "data") -> DataFrame:
    """Keep only the unexploded payload column."""
    return df.select(column)


def array_of_structs_flatten(df: DataFrame, array_column, paths: dict[str, str],
                             keep: Sequence[str] = ()) -> DataFrame:
    """Explode an array of structs and pull nested fields out by dotted path.

    ``paths`` maps output column names to paths inside an element.  A NULL or empty array emits
    no row; a NULL element emits an all-NULL row.
    """
    exploded = df.select(*keep, F.explode(array_column).alias("_el"))
    return exploded.select(*keep, *[struct_field(f"_el.{p}").alias(n) for n, p in paths.items()])


def columns_normalize(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename result columns (``renames`` maps old to new names) and lower-case every name, so
    results read back from a case-folding SQL target match the lake's names."""
    renames = renames or {}
    return df.toDF(*[renames.get(c, c).lower() for c in df.columns])
