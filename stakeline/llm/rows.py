"""Pass input rows through an operator without column name collisions.

An operator packs each input row into a single ``row`` struct column, adds its intermediate columns
alongside it, and unpacks it at the end. Output columns overwrite input columns of the same name,
and no other names can collide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, xxhash64


def pack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and select ``extra_columns`` alongside it."""
    aliased = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(df: DataFrame, *output_columns: str) -> DataFrame:
    """Unpack the ``row`` struct into its original columns, followed by ``output_columns``."""
    passthrough = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in passthrough], *output_columns
    )


def expand_struct(struct_expr: Column) -> Column:
    """Expand a struct into columns, evaluating it once even if a later filter uses a field."""
    return inline(array(struct_expr))


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    expanded = df.select(struct("*").alias("row"), expand_struct(struct_expr))
    return unpack_rows(expanded, *expanded.columns[1:])


def row_hash(*extra_columns: Column | str) -> Column:
    """Hash a packed row of any schema, together with ``extra_columns``."""
    # Referencing every column here would make the optimizer infer exponentially many constraints.
    return xxhash64(*extra_columns, col("row").cast("string"))


def pack_with_key(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each packed ``row`` with its ``text`` and a ``key`` shared only by exact duplicates.

    The key is safe to join on even if its ``id`` is null. Keys sort by id, nulls last.
    """
    is_null_id = col("id").isNull().alias("unnamed")
    key = struct(is_null_id, "id", row_hash("text").alias("hash")).alias("key")
    return pack_rows(df, id=col(id_column), text=col(text_column)).select(
        "row", key, "text"
    )
