"""Reading silver files written by earlier runs under one declared schema.

Files written one capture at a time drift: an integer column holding a null
was stored as double, a page without cards stored no columns. Files are grouped
by their own footer schema, each group is read as it is, cast to the declared
schema, and the groups are unioned by column name; a column a file lacks reads
as null and a whole double in an integer column reads as that integer.
"""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROJECT_SCHEMA = T.StructType(
    [
        T.StructField("fuente", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("direccion", T.StringType()),
        T.StructField("moneda", T.StringType()),
        T.StructField("precio_desde", T.DoubleType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("n_tipologias", T.LongType()),
    ]
)

TYPOLOGY_SCHEMA = T.StructType(
    [
        T.StructField("modelo", T.StringType()),
        T.StructField("area_m2", T.DoubleType()),
        T.StructField("precio_desde", T.DoubleType()),
        T.StructField("moneda", T.StringType()),
        T.StructField("unidades_disponibles", T.LongType()),
        T.StructField("piso_min", T.LongType()),
        T.StructField("piso_max", T.LongType()),
        T.StructField("dormitorios", T.LongType()),
        T.StructField("banos", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("parse_ok", T.BooleanType()),
        T.StructField("fuente", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("proyecto", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("card_pos", T.IntegerType()),
    ]
)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.LongType, T.IntegerType)):
            d = c.try_cast("double")
            c = F.when(d == F.floor(d), d.try_cast(field.dataType))
        else:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _footer_schema(path: str) -> str:
    from pyarrow import fs as pafs

    try:
        filesystem, inner = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
        return str(pq.read_schema(inner, filesystem=filesystem))
    except (OSError, ValueError):
        return path


def _footer_groups(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """Data files under ``paths`` grouped by footer schema.

    Only the file listing and each file's footer are read on the driver; the
    rows are read by the executors, one scan per schema group.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files: list[str] = []
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        for status in fs.globStatus(jpath) or []:
            if status.isDirectory():
                it = fs.listFiles(status.getPath(), True)
                while it.hasNext():
                    f = it.next().getPath().toString()
                    if f.endswith(".parquet") and "/_" not in f and "/." not in f:
                        files.append(f)
            else:
                files.append(status.getPath().toString())
    groups: dict[str, list[str]] = {}
    for f in files:
        groups.setdefault(_footer_schema(f), []).append(f)
    return groups


def read_silver(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """All silver files under ``paths`` as one table in ``schema``; error when none match."""
    groups = _footer_groups(spark, paths)
    if not groups:
        raise FileNotFoundError(f"no silver files under {paths}")
    frames = [_conform(spark.read.parquet(*files), schema) for files in groups.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
