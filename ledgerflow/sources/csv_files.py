"""CSV extracts in and out.

Reading binds columns by the lower-cased header name of each file, so files
may order or case their headers differently, and decodes each file with the
first charset that reads it: UTF-8 (a byte-order mark is dropped), then
cp1251, then latin1, which accepts any bytes.  Both checks are distributed:
one text scan computes, per file, its first line and whether every line is
valid UTF-8 or holds the one byte cp1251 leaves undefined (0x98).  Files
are then read in groups sharing a charset and header, with Spark's CSV
reader, and unioned by name.  Values stay text; an empty field is NULL.

A large extract may come in parts: files in a folder named ``file_name=<its name>``, each with the
header, their names in the order of the lines.

Writing renders every value as text first (dates ``yyyy-MM-dd``, money as
plain decimals), quotes a field only when it holds the separator, a quote or
a line break, and can start the file with a UTF-8 byte-order mark.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, StringType, StructField, StructType

BOM = "﻿"

# Charsets tried in order.
UTF8 = "UTF-8"
CP1251 = "windows-1251"
LATIN1 = "ISO-8859-1"


def _decoded_url(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _places() -> tuple[Column, Column, Column]:
    """A line's extract, the file that it is in, and the file's path."""
    path = _decoded_url(F.col("_metadata.file_path"))
    own = F.regexp_extract(path, "([^/]+)$", 1)
    # in a folder's name, Spark writes some characters as their codes
    folder = _decoded_url(F.regexp_extract(path, "/file_name=([^/]+)/[^/]+$", 1))
    return F.coalesce(F.nullif(folder, F.lit("")), own), own, path


def file_profiles(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Per file: path, its extract's name, first line, the charset that decodes it, and
    ``quoted_breaks``: whether quotes are open at the end of some line, so that fields hold line breaks."""
    name, _, path = _places()
    lines = (_files(spark).text(paths)
             .select("value", path.alias("file_path"), name.alias("file_name"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("seq")))
    raw_hex = F.hex(F.col("value").cast("binary"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    per_file = lines.groupBy("file_path", "file_name").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("utf8"),
        F.bool_or(raw_hex.rlike("^(..)*98")).alias("has_98"),
        F.bool_or(quotes % 2 == 1).alias("quoted_breaks"),
        F.min_by(F.when(F.col("block") == 0, F.col("value").cast("binary")),
                 F.when(F.col("block") == 0, F.col("seq"))).alias("first_line"))
    charset = (F.when(F.col("utf8"), F.lit(UTF8))
               .when(~F.col("has_98"), F.lit(CP1251)).otherwise(F.lit(LATIN1)))
    return per_file.select("file_path", "file_name", "first_line", "quoted_breaks",
                           charset.alias("charset"))


def _files(spark: SparkSession) -> DataFrameReader:
    """Reads folders below the given ones too, without making columns of their names."""
    return spark.read.option("recursiveFileLookup", True)


def _header_names(first_line: bytes, charset: str, sep: str) -> tuple[str, ...]:
    text = first_line.decode(charset).lstrip(BOM).rstrip("\r\n")
    return tuple(name.strip().strip('"').lower() for name in text.split(sep))


def _unless(field: Column, missing: tuple[str, ...]) -> Column:
    return F.when(~field.isin(*missing), field) if missing else field


def _escaped(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _decoded(field: Column, charset: str) -> Column:
    """Text of a single-byte charset that was read as latin1, where every byte is a character."""
    if charset in (UTF8, LATIN1):
        return field
    high = bytes(range(128, 256))
    return F.translate(field, high.decode("latin-1"), high.decode(charset, "replace"))


def read_extract_lines(spark: SparkSession, paths: list[str], columns: list[str], sep: str = ",",
                       charset: str | None = None, missing: tuple[str, ...] = ()) -> DataFrame:
    """Extract lines as text columns bound by lower-cased header name, with their places.

    Returns ``file_name``, ``delivered`` (the columns that the file has), ``part``, ``block`` and ``seq``
    (which order the lines of an extract) and ``columns`` (absent ones NULL).  ``charset`` names the
    files' charset, UTF-8 or any single-byte one; without it each file is decoded with the
    first that reads it.  ``missing`` lists texts that stand for a missing value, such as ``NA``.  Only
    files whose fields hold line breaks are read as a whole.
    """
    profiles = file_profiles(spark, paths).collect()
    if not profiles:
        raise FileNotFoundError(f"no extract files in {paths}")
    groups: dict[tuple, list[str]] = {}
    for row in profiles:
        used = charset or row["charset"]
        header = _header_names(bytes(row["first_line"]), used, sep)
        groups.setdefault((used, header, row["quoted_breaks"]), []).append(row["file_path"])
    parts, (name, part, _) = [], _places()
    for (used, header, quoted_breaks), files in groups.items():
        unknown = [h for h in header if h not in columns]
        if unknown:
            raise ValueError(f"unknown columns {unknown} in {files[0]}")
        df = (_files(spark).schema(StructType([StructField(h, StringType()) for h in header]))
              .option("header", True).option("enforceSchema", True)
              .option("sep", sep).option("quote", '"').option("escape", '"')
              .option("encoding", UTF8 if used == UTF8 else LATIN1)
              .option("multiLine", quoted_breaks).option("mode", "FAILFAST")
              .csv([_escaped(f) for f in files]))
        parts.append(df.select(
            name.alias("file_name"), part.alias("part"),
            F.array(*[F.lit(h) for h in header]).alias("delivered"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            *[(_unless(_decoded(F.col(c), used), missing) if c in header else F.lit(None).cast("string")).alias(c)
              for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def read_extract_files(spark: SparkSession, paths: list[str], columns: list[str],
                       sep: str = ",", charset: str | None = None) -> DataFrame:
    """``file_name`` and ``columns`` of extract files; see :func:`read_extract_lines`."""
    return read_extract_lines(spark, paths, columns, sep, charset).select("file_name", *columns)


def render_text(df: DataFrame) -> DataFrame:
    """Every column as export text: dates ISO, decimals plain, NULL stays NULL."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, DoubleType):  # never with an exponent
            c = c.cast("decimal(38,22)").cast("string")
        else:
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(out)


def write_csv(df: DataFrame, path: str, sep: str = ",", bom: bool = False,
              single_file: bool = True) -> tuple[str, int]:
    """Writes ``df`` as CSV with a header to the folder ``path``.

    Returns the file written and its number of data lines (counted while
    writing).  ``single_file`` writes one file (one task), as a report
    export expects.
    """
    text = render_text(df)
    if bom:
        first = text.columns[0]
        text = text.withColumnRenamed(first, BOM + first)
    if single_file:
        text = text.coalesce(1)
    counted = Observation(f"csv-{uuid.uuid4().hex[:8]}")
    text = text.observe(counted, F.count(F.lit(1)).alias("rows"))
    (text.write.mode("errorifexists")
     .option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))
    return data_files(df.sparkSession, path, ".csv")[0], int(counted.get["rows"])


def data_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Data files (not markers) in a folder written by Spark."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.getPath().getName().endswith(suffix)
                  and not s.getPath().getName().startswith(("_", ".")))


def read_csv_fields(spark: SparkSession, path: str, columns: list[str],
                    sep: str = ",") -> DataFrame:
    """The data lines of a CSV file with a header, split into text fields.

    Fields are returned exactly as written: an empty field is an empty
    string, not NULL.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    raw = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
           .option("sep", sep).option("quote", '"').option("escape", '"')
           .option("mode", "FAILFAST").csv(path))
    return raw.select([F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_typed_csv(spark: SparkSession, path: str, schema: StructType,
                   sep: str = ",") -> DataFrame:
    """A CSV file with a header (byte-order mark dropped) typed to ``schema`` by name."""
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
           .option("escape", '"').option("mode", "FAILFAST").csv(path))
    raw = raw.toDF(*[c.lstrip(BOM).lower() for c in raw.columns])
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, DateType):
            c = F.to_date(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, DecimalType):
            c = c.cast(f.dataType)
        else:
            c = c.cast(f.dataType)
        out.append(c.alias(f.name))
    return raw.select(out)
