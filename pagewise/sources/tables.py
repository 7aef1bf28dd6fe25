"""Table sources and sinks with fixed schemas.

Parquet tables are read with the schemas of ``pagewise.schemas`` so column
pruning and filter pushdown reach the scan.  The feature CSV used for human
annotation is written and read with RFC-4180 quoting, so texts holding
commas, quotes or newlines survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewise import schemas
from pagewise.session import materialize


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its fixed schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_labelled_table(spark: SparkSession, root: str, name: str = "feature_rows") -> DataFrame:
    """Read labelled feature rows after checking the file's own columns.

    A fixed schema would fill a missing column with nulls, so the check comes
    before it.
    """
    check_feature_columns(spark.read.parquet(table_path(root, name)).columns)
    return read_table(spark, root, name)


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def check_feature_columns(columns, required=None) -> None:
    """Fail before any data is read when a required column is missing.

    The error names both the required and the found columns.
    """
    required = list(required or schemas.REQUIRED_FEATURE_COLUMNS)
    missing = [c for c in required if c not in set(columns)]
    if missing:
        raise ValueError(
            f"feature file lacks required columns {missing}; "
            f"required: {required}; found: {list(columns)}")


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: Stands for a quoted empty text while files are read; an unquoted one is null.
QUOTED_EMPTY = "\0"


def dealt_by(rows: DataFrame, name: str) -> DataFrame:
    """All rows of a ``name`` in one task, to be written as one file.

    A file takes time however small it is.  So the number of tasks is given; otherwise
    Spark merges tasks with little data, and one would write thousands of files.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), name)


def write_feature_csv(df: DataFrame, path: str, partition_by: str | None = "doc_id",
                      mode: str = "overwrite") -> None:
    """Write feature rows as CSV with a header, one file set per document.

    Column order follows the annotation layout; ``partition_by`` puts each
    document's rows in their own folder.
    """
    cols = list(schemas.FEATURE_CSV_COLUMNS)
    if partition_by and partition_by in df.columns:
        cols = cols + [partition_by]
    rows = df.select(*cols)
    if partition_by and partition_by in df.columns:
        rows = dealt_by(rows, partition_by)
    writer = rows.write.mode(mode).options(**_CSV_OPTIONS)
    if partition_by and partition_by in df.columns:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def write_text_files(rows: DataFrame, name: str, path: str) -> None:
    """Write ``rows`` (column ``name`` and a text) as one file for each name, in
    a folder called after it."""
    dealt_by(rows, name).write.mode("overwrite").partitionBy(name).text(path)


def read_feature_csv(spark: SparkSession, path: str,
                     schema: T.StructType | None = None,
                     partition_column: str | None = "doc_id") -> DataFrame:
    """Read a feature CSV (header, quoted multi-line texts) with a fixed schema."""
    schema = schema or schemas.FEATURE_CSV
    if partition_column and partition_column not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField(partition_column, T.LongType())])
    return (spark.read.schema(schema)
            .options(**_CSV_OPTIONS)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .csv(path))


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a labelled training CSV after checking its header for required columns."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    check_feature_columns(header)
    known = {f.name: f for f in schemas.FEATURE_CSV.fields}
    # Spark matches CSV columns by position, so the schema follows the header.
    fields = [known.get(name, T.StructField(name, T.StringType())) for name in header]
    rows = (spark.read.schema(T.StructType(fields))
            .options(**_CSV_OPTIONS).option("multiLine", "true").csv(path))
    return rows.select(*[name for name in header if name in known])


def labelled_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``found`` (its columns) and ``accepted`` of each CSV file under ``path``.

    A file is accepted if its header names all required columns, in any order.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("file"), "value",
                     F.monotonically_increasing_id().alias("line")))
    required = F.array(*map(F.lit, schemas.REQUIRED_FEATURE_COLUMNS))
    names = F.transform(F.split("header", ","), lambda c: F.trim(F.regexp_replace(c, '["\ufeff]', "")))
    return (lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))
            .select("file", names.alias("found"))
            .withColumn("accepted", F.size(F.array_except(required, "found")) == 0))


def import_labelled_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Training rows of all labelled CSV files under ``path``, and the rejected files.

    Columns are matched by name, file by file; files that lack a required
    column are rejected whole (``file``, ``required``, ``found``).  Rows with
    a null are left out.  All files are read in one scan by position, and
    each row finds its columns through its file's header.
    """
    files = materialize(labelled_csv_files(spark, path))
    width = files.agg(F.max(F.size("found"))).first()[0] or 1
    cells = [f"c{k}" for k in range(width)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in cells)).options(**_CSV_OPTIONS)
            .option("multiLine", "true").option("recursiveFileLookup", "true")
            .option("emptyValue", QUOTED_EMPTY).csv(path)
            .select(F.transform(F.array(*cells), lambda c: F.when(c == QUOTED_EMPTY, "").otherwise(c)).alias("cells"),
                    F.col("_metadata.file_path").alias("file")))
    types = {f.name: f.dataType for f in schemas.FEATURE_ROWS.fields}
    value = lambda name: F.get("cells", F.array_position("found", F.lit(name)).cast("int") - 1)
    training = (rows.join(files.where("accepted"), "file")
                .select(*[value(c).try_cast(types[c]).alias(c) for c in schemas.REQUIRED_FEATURE_COLUMNS])
                .na.drop(how="any"))
    rejected = files.where("not accepted").select(
        "file", F.array(*map(F.lit, schemas.REQUIRED_FEATURE_COLUMNS)).alias("required"), "found")
    return training, rejected
