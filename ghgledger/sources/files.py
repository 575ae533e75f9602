"""CSV import and export in the processed-file format.

Processed tables are headered UTF-8 CSV: a field is quoted only when it holds the
separator or a quote, inner quotes are doubled, NULL is an empty field and lines
end with CRLF.  Leading and trailing spaces are data and are kept.  Codes stay
text: ``NA`` (Namibia) is never read as a missing value.

A quoted field may hold line breaks, so files are read record by record, each file by one
task.  Large tables are written as folders of many files, which are read in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ghgledger.operators.sizing import bounded_broadcast
from ghgledger.schemas import LOCATION_FIELDS
from ghgledger.session import cut_lineage

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_table_csv(df: DataFrame, path: str, sort_by: Sequence[str] = (),
                    mode: str = "overwrite") -> None:
    """Write ``df`` as processed CSV into folder ``path`` (replaced by default).

    Rows are range-partitioned by ``sort_by`` so part files concatenate in order;
    every part file starts with the header, also when there are no rows.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


# Null marker that cannot occur in text, so that only an unquoted empty field is
# NULL while a quoted empty field ("") stays an empty string.
NO_NULL_TEXT = "\u0001"


def read_csv_strings(spark: SparkSession, path: str | list[str], keep_empty: bool = False,
                     **options: str) -> DataFrame:
    """Read a headered CSV with every column as text.

    An empty field is NULL.  With ``keep_empty`` a quoted empty field ("") is
    read as the empty string, which the writer produces for empty text, so a
    written table reads back unchanged; without it empty text is NULL too.
    """
    extra = {"nullValue": NO_NULL_TEXT} if keep_empty else {}
    return spark.read.options(**{**READ_OPTIONS, **extra, **options}).csv(path)


def read_records(spark: SparkSession, path: str, fields: Sequence[str] | None = None,
                 line_end: str | None = None, through: bool = False) -> DataFrame:
    """Every record of headered CSV files as text, with its place and what is wrong with it.

    Adds ``file``, ``record`` (1-based place in its file), ``problem`` ('too few fields',
    'too many fields', 'unreadable' or NULL) and ``original``, the text of a broken record, whose
    fields are all NULL.  Empty fields are NULL.  ``fields`` names the columns; by default the
    header does.  With ``line_end`` given, as in files from elsewhere, line breaks inside fields stay exactly
    as they are; without it they are read as :func:`write_table_csv` writes them.  With ``through`` the files
    continue each other in the order of their names, and ``record`` counts on from one to the next.
    """
    options = {**READ_OPTIONS, **({"lineSep": line_end} if line_end else {})}
    fields = list(fields) if fields else spark.read.options(**options).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, "original"]])
    rows = spark.read.schema(schema).options(**options, columnNameOfCorruptRecord="original").csv(path)
    rows = number_lines(rows.withColumn("file", F.col("_metadata.file_path")), "record", through)
    # Separators inside quotes are text.
    found = F.regexp_count(F.regexp_replace("original", '"[^"]*"', ""), F.lit(",")) + 1
    problem = (F.when(F.col("original").isNull(), None).when(found < len(fields), "too few fields")
               .when(found > len(fields), "too many fields").otherwise("unreadable"))
    whole = F.col("original").isNull()
    return rows.select("file", F.col("record").cast("bigint").alias("record"), problem.alias("problem"), "original",
                       *[F.when(whole & (F.col(c) != ""), F.col(c)).alias(c) for c in fields])


def set_broken_aside(records: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write :func:`read_records` as two tables, the whole records and the broken ones with place and reason.

    They go to the new folders ``records`` and ``broken`` under ``folder``; returns both, read back.
    """
    records = cut_lineage(records)
    records.where("problem IS NULL").drop("problem", "original").write.parquet(f"{folder}/records")
    records.where("problem IS NOT NULL").select("file", "record", "problem", "original").write.parquet(f"{folder}/broken")
    read = records.sparkSession.read
    return read.parquet(f"{folder}/records"), read.parquet(f"{folder}/broken")


def conform(df: DataFrame, schema: T.StructType, allow_unknown: bool = False) -> DataFrame:
    """Bind text columns by name to ``schema``: convert types, fill absent columns.

    Text that cannot be converted becomes NULL (``try_cast``); a column not in
    the schema is an error unless ``allow_unknown``.
    """
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown and not allow_unknown:
        raise ValueError(f"columns not in the target schema: {unknown}")
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name)
            if not isinstance(field.dataType, T.StringType):
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType,
                   keep_empty: bool = False, broken_to: str | None = None) -> DataFrame:
    """Read a processed table whose header may reorder or omit nullable columns.

    With ``broken_to``, a folder for this read, records with too few or too many fields are
    written there with file, place and reason; otherwise missing fields are NULL and extra ones dropped.
    """
    if broken_to is None:
        return conform(read_csv_strings(spark, path, keep_empty), schema)
    whole, _ = set_broken_aside(read_records(spark, path), broken_to)
    return conform(whole.drop("file", "record"), schema)


def read_code_list(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    """Read a headered code list as text; ``NA`` stays a code, blanks become NULL.

    A ``#`` before the first column name is dropped.  ``line_numbers`` adds ``line_no``,
    the place of each row in the file, which may be a folder of files that continue each other.
    """
    rows = read_csv_strings(spark, path)
    columns = [c.removeprefix("#") for c in rows.columns]
    return (number_lines(rows, "line_no", through=True) if line_numbers else rows).toDF(*columns, *["line_no"] * line_numbers)


def _literal(path: str) -> str:
    """A path in which no character stands for others."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


def find_headers(spark: SparkSession, root: str, source_names: Sequence[str], table: str) -> DataFrame:
    """The first line (``header``) of each ``file`` that holds ``table`` in one of the listed folders."""
    listed = ",".join(_literal(name) for name in dict.fromkeys(source_names))
    try:
        lines = spark.read.text(f"{root.rstrip('/')}/{{{listed}}}/{table}.csv")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file string, header string")
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    return (lines.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place")).where("value <> ''")
            .groupBy("file").agg(F.min_by("value", "place").alias("header")))


def scan_sources(spark: SparkSession, root: str, source_names: Sequence[str], table: str,
                 schema: T.StructType) -> DataFrame:
    """Read ``<root>/<source>/<table>.csv`` for each listed source.

    Rows are tagged with ``source`` (the folder name) and ``rank`` (1-based
    position in the list).  Sources without that table are skipped, and files of
    other tables or folders not listed are never opened.  Files with the same header are
    read by one scan, however many sources there are.
    """
    ranks: dict[str, list[int]] = {}
    for rank, name in enumerate(source_names, start=1):
        ranks.setdefault(name.strip("/"), []).append(rank)
    depths = sorted({name.count("/") + 1 for name in ranks}, reverse=True)
    found = find_headers(spark, root, source_names, table).collect() if ranks else []
    alike: dict[str, list[str]] = {}
    places = []
    for r in found:
        path = unquote(r.file)
        alike.setdefault(r.header, []).append(_literal(path))
        folders = path.rpartition(f"/{table}.csv")[0].split("/")
        name = next(n for n in ("/".join(folders[-d:]) for d in depths) if n in ranks)
        places += [(r.file, source_names[rank - 1], rank) for rank in ranks[name]]
    tagged = T.StructType([*schema.fields, T.StructField("_file", T.StringType())])
    rows = spark.createDataFrame([], tagged)
    for paths in alike.values():
        text = read_csv_strings(spark, paths).withColumn("_file", F.col("_metadata.file_path"))
        rows = rows.unionByName(conform(text, tagged))
    places = spark.createDataFrame(places, "_file string, source string, rank int")
    return rows.join(bounded_broadcast(places), "_file").select(*schema.fieldNames(), "source", "rank")


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """Source folder names listed in a manifest, one per line, in order.

    The manifest is a short list of names, so it is read to the driver.
    """
    lines = spark.read.text(path).select(F.trim("value").alias("v"))
    return [r.v for r in lines.where(F.col("v") != "").collect()]


def number_lines(df: DataFrame, name: str = "line_in_part", through: bool = False) -> DataFrame:
    """Add the 1-based line number of each row within its source file.

    With ``through`` all files of ``df`` continue each other in the order of their names.

    Works split-parallel: each file split's rows carry consecutive ids from the
    scan, split sizes are summed per file into offsets (one row per split), and
    each row's number is its split offset plus its place in the split.
    """
    scanned = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_mono"))
    scanned = cut_lineage(scanned)
    splits = scanned.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_mono").alias("_first"))
    before = Window.partitionBy(F.lit(0) if through else "_file").orderBy("_file", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = scanned.join(splits, ["_file", "_block"])
    out = out.withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first") + 1)
    return out.drop("_file", "_block", "_mono", "_n", "_first", "_offset")


LOCATION_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOCATION_FIELDS])


def read_location_parts(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read headerless Latin-1 location files with the twelve positional fields.

    ``file_part`` is the 1-based position of the file in ``paths`` and
    ``line_in_part`` the line number within that file.  Empty fields are NULL.  A large file may
    be a folder of files that continue each other in the order of their names.
    """
    out = None
    for part, path in enumerate(paths, start=1):
        df = (spark.read.schema(LOCATION_SCHEMA)
              .options(header="false", encoding="ISO-8859-1", quote='"', escape='"',
                       ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
              .csv(path))
        df = number_lines(df, through=True).withColumn("file_part", F.lit(part))
        out = df if out is None else out.unionByName(df)
    return out.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in LOCATION_FIELDS],
                      "file_part", F.col("line_in_part").cast("bigint"))
