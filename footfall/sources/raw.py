"""Raw tables read with declared schemas.

Each raw table lives at ``<data_dir>/<name>.parquet``. Columns and types are
declared in :mod:`footfall.schemas`; nothing is inferred, and a file whose
columns or types differ is rejected before any work starts. Reading with the
declared schema lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw table's columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(
            _strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType)
        )
    return dtype


def schema_problems(found: T.StructType, declared: T.StructType, exact: bool = False) -> list[str]:
    """Differences between a file's schema and the declared one; extra columns count if ``exact``."""
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if exact:
        problems += [f"unexpected column {name}" for name in have if name not in declared.names]
    return problems


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with the columns that its files have."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern under which a raw table's files arrive.

    A table is a single file, or a folder of part files that may grow. A table
    without any file is an error, as its stream would end without a row.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(path.toString())
    if files.getFileStatus(path).isFile():
        return str(data_dir), f"{name}.parquet"
    if not any(part.getPath().getName().endswith(".parquet") for part in files.listStatus(path)):
        raise FileNotFoundError(f"no Parquet file in {path.toString()}")
    return table_path(data_dir, name), "*.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, validate: bool = True, exact: bool = False
) -> DataFrame:
    """Read one raw table with its declared schema.

    Further columns are left out, or rejected if ``exact``.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        # Only the Parquet footer is read here, not the data.
        problems = schema_problems(spark.read.parquet(path).schema, declared, exact)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    df = spark.read.schema(declared).parquet(path)
    if name == "weather_daily":
        df = nan_to_null(df, ["temp_c", "precipitation_mm"])
    return df


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NaN by NULL in the given double columns."""
    return df.withColumns(
        {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns}
    )


def read_tables(
    spark: SparkSession, data_dir: str, names: list[str] | None = None
) -> dict[str, DataFrame]:
    names = names or list(RAW_SCHEMAS)
    return {name: read_table(spark, data_dir, name) for name in names}
