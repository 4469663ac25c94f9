"""File datasets: landing a DataFrame in a format and reading it back.

Every writer goes to a folder that the caller names (or a fresh one under
the shared root); readers always take a declared schema so no job pays for a
schema-inference pass over large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..workspace import new_folder

# Spark's Avro data source, addressed by its class name so that it resolves
# without a short-name registration.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Codecs each columnar or row format accepts here.
FORMAT_CODECS = {
    "parquet": ("gzip", "snappy", "zstd", "lz4", "uncompressed"),
    "orc": ("zlib", "snappy", "zstd", "lz4", "none"),
    "avro": ("deflate", "snappy", "bzip2", "xz", "zstandard", "uncompressed"),
}

# Text form of timestamps in delimited and JSON files: microseconds kept.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TEXT_TIME_OPTIONS = {"timestampNTZFormat": TIMESTAMP_TEXT, "timestampFormat": TIMESTAMP_TEXT}

# Hadoop codecs for text output, by short name.
TEXT_CODECS = ("gzip", "bzip2", "snappy", "deflate", "lz4", "zstd", "none")


def format_name(fmt: str) -> str:
    return AVRO_FORMAT if fmt == "avro" else fmt


def clustered_for_write(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    A rebalance lets adaptive execution split a partition value that holds
    many rows into several tasks and merge small ones, so each task writes few
    folders and no task writes a whole hot value alone.
    """
    return df.hint("rebalance", *columns)


def land(
    df: DataFrame,
    folder: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> str:
    """Write a DataFrame as a dataset folder and return the folder."""
    if partition_by:
        df = clustered_for_write(df, partition_by)
    writer = df.write.mode(mode).format(format_name(fmt))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(folder)
    return folder


def read_back(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read a dataset folder with a declared schema (partition columns included)."""
    reader = spark.read.format(format_name(fmt)).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(folder)


def round_trip(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    write_options: dict | None = None,
    read_options: dict | None = None,
) -> DataFrame:
    """Land ``df`` in a fresh folder and return the landed data, columns in order."""
    folder = new_folder(spark, name)
    land(df, folder, fmt, partition_by=partition_by, options=write_options)
    return read_back(spark, folder, df.schema, fmt, read_options).select(*df.columns)


def write_text_lines(df: DataFrame, column: str, folder: str, codec: str | None = None) -> str:
    """Write one text line per row from a string column, optionally compressed."""
    writer = df.select(F.col(column).alias("value")).write.mode("overwrite")
    if codec and codec != "none":
        writer = writer.option("compression", codec)
    writer.text(folder)
    return folder


def read_text_lines(spark: SparkSession, folder: str, column: str = "value") -> DataFrame:
    """Lines of the text files in a folder (compressed files are decoded by suffix)."""
    return spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", column)


def write_pairs(pairs: DataFrame, folder: str, codec: str | None = None) -> str:
    """Write a frame of two columns, key and value, as a SequenceFile.

    Whole numbers become LongWritable and texts become Text, as the column types say.  A file holds
    one class of keys and one of values, so these can't follow the size of each number.
    Nulls have no such form and stop the write.
    """
    jvm = pairs.sparkSession.sparkContext._jvm
    encoders, writables = jvm.org.apache.spark.sql.Encoders, jvm.org.apache.spark.WritableFactory
    forms = {
        "bigint": (encoders.LONG, "java.lang.Long", writables.longWritableFactory),
        "string": (encoders.STRING, "java.lang.String", writables.stringWritableFactory),
    }
    encode, names, to_writable = zip(*[forms[kind] for _, kind in pairs.dtypes])
    tags = [jvm.scala.reflect.ClassTag.apply(jvm.java.lang.Class.forName(name)) for name in names]
    filled = pairs.select(*[
        F.coalesce(F.col(f"`{c}`"), F.raise_error(F.lit(f"{c} is null")).cast(kind)).alias(c) for c, kind in pairs.dtypes
    ])
    rows = getattr(filled._jdf, "as")(encoders.tuple(*[e() for e in encode])).rdd()
    writer = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(rows, *tags, *[w() for w in to_writable])
    codec_class = jvm.java.lang.Class.forName(codec) if codec else None
    writer.saveAsSequenceFile(folder, jvm.scala.Option.apply(codec_class))
    return folder
