"""Reading the raw order files under their declared schemas.

A declared schema is enforced, not assumed: a missing file, a missing column
or a column stored with another type is an error, never an empty or silently
re-typed table. The stored schema comes from the file footer (Parquet) or the
header line (CSV), so the check costs no pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartpulse.functions.columns import nan_to_null
from cartpulse.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A stored table does not match its declared schema."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def check_schema(stored: T.StructType, declared: T.StructType, where: str, fill_missing: bool = False) -> None:
    """Raise unless every declared column is stored, under the same type; ``fill_missing`` lets columns be absent."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            if not fill_missing:
                problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", fill_missing: bool = False) -> DataFrame:
    """Read one file or folder under a declared schema.

    Parquet: the stored schema must contain the declared columns with the same
    types; extra stored columns are dropped. With ``fill_missing`` an absent column is read as NULL, for
    checks that report it. CSV: the header must name the
    declared columns and every value must parse (``FAILFAST``).
    Double columns have NaN turned into NULL; text is left as stored.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(df.schema, schema, path, fill_missing)
        df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns})
    elif fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise SchemaMismatch(f"{path}: missing column(s) {', '.join(missing)}")
        df = (
            spark.read.schema(T.StructType([schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in header]))
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", False)
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", fill_missing: bool = False) -> DataFrame:
    """One raw input table (``shop_orders``, ``lines_prior``, ...) by name."""
    if name not in RAW_TABLES:
        raise KeyError(f"unknown raw table {name!r}; known: {', '.join(RAW_TABLES)}")
    return read_declared(spark, table_path(data_dir, name, fmt), RAW_TABLES[name], fmt, fill_missing)


def line_items_union(prior: DataFrame, train: DataFrame) -> DataFrame:
    """Prior and train line items as one ``order_products`` table, every row kept."""
    return prior.unionByName(train)
