"""Table sources and sinks.

Every input is a flat table. Parquet is the native format; CSV readers exist
for the raw extracts analysts receive. Results that a job must persist are
written under the session's shared work folder (``spark.checkpoint.dir``), so
they survive the loss of any executor and are visible to every node.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or temporary view by bare or database-qualified name."""
    return spark.table(name)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read headered CSV from any Hadoop-readable URI.

    With a schema the read is a single pass; without one the types are found from the
    values (see :func:`infer_types`), which costs an extra pass.
    """
    reader = spark.read.option("header", True)
    return infer_types(reader.csv(path)) if schema is None else reader.schema(schema).csv(path)


def scan_csv_nulls(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    tokens: tuple[str, ...] = ("", "NA", "?"),
) -> DataFrame:
    """Read headered CSV treating every token in ``tokens`` as missing.

    Spark's ``nullValue`` option accepts one token only, so the file is read as
    text and each column is typed with ``try_cast`` after the tokens are turned
    into NULL. A value that does not parse also becomes NULL.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.option("header", True).schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cleaned = F.when(~F.trim(c).isin(list(tokens)), c)
        if isinstance(f.dataType, T.StringType):
            cols.append(cleaned.alias(f.name))
        else:
            cols.append(cleaned.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def inline_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small literal table, for lookups such as payoff or recode tables."""
    return spark.createDataFrame(rows, schema)


def sink_csv(df: DataFrame, path: str, null_value: str = "NA") -> None:
    """Write ``df`` as headered CSV with missing values written as ``null_value``.

    Existing output is never replaced: writing to a path that already holds
    data fails, so each run writes to a new folder (see :func:`run_dir`).
    """
    df.write.mode("errorifexists").option("header", True).option("nullValue", null_value).option(
        "emptyValue", '""'
    ).csv(path)


#: Exports written by this process; only these are ever replaced.
_OWN_EXPORTS: set[str] = set()


def replace_csv(df: DataFrame, *name: str) -> str:
    """Write ``df`` as the current version of the export ``name``, and return its path.

    The path is the same for every export of that name in one application, below
    :func:`work_dir`. The new version is written completely beside it and then takes its place, so
    a reader finds the old or the new one, never a part, and a failed write changes nothing.
    Only an earlier version that this process wrote is removed; anything else at the path is an error.
    """
    spark = df.sparkSession
    path = work_dir(spark, "exports", *name)
    new, old = (f"{path}-{state}-{uuid.uuid4().hex}" for state in ("new", "old"))
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(path).getFileSystem(spark._jsc.hadoopConfiguration())
    earlier = files.exists(hadoop(path))
    if earlier and path not in _OWN_EXPORTS:
        raise FileExistsError(f"{path} was not written by this process")
    sink_csv(df, new)
    if earlier:
        files.rename(hadoop(path), hadoop(old))
    if not files.rename(hadoop(new), hadoop(path)):
        raise OSError(f"{new} could not be moved to {path}")
    _OWN_EXPORTS.add(path)
    if earlier:
        files.delete(hadoop(old), True)
    return path


#: CSV dialect that gives every text back as it was: doubled quotes, no trimming, line breaks inside quotes.
EXACT_CSV = {
    "header": True, "nullValue": "NA", "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def stage_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write all rows as headed CSV files in the new folder ``path``, missing values as NA.

    Texts may hold line breaks, so a reader cannot split a file; ``rows_per_file`` bounds the work of one task.
    """
    (
        df.write.mode("errorifexists").options(**EXACT_CSV).option("quoteAll", True)
        .option("maxRecordsPerFile", rows_per_file).csv(path)
    )


def load_csv(
    spark: SparkSession, path: str, schema: T.StructType, tokens: tuple[str, ...] = ("", "NA", "?")
) -> DataFrame:
    """Read files written by :func:`stage_csv` with their types; a text that equals one of ``tokens`` becomes NULL.

    A line that does not fit ``schema`` fails the read instead of turning into NULLs.
    """
    rows = spark.read.options(**EXACT_CSV, multiLine=True, mode="FAILFAST").schema(schema).csv(path)
    return rows.select(
        *[
            F.when(~F.col(f"`{f.name}`").isin(*tokens), F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in schema.fields
        ]
    )


#: Texts of whole and of decimal numbers; the latter have a point, and an exponent if large or small.
WHOLE_NUMBER = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"


def infer_types(rows: DataFrame, missing: tuple[str, ...] = ("", "NA", "NaN")) -> DataFrame:
    """Give every text column of ``rows`` the narrowest type that holds all its values.

    A text that equals one of ``missing`` becomes NULL. A column is ``bigint`` if all
    others are whole numbers, ``double`` if each is a whole or a decimal number, and text otherwise,
    also if no value is present. Whole numbers beyond 64 bits make it text, so that no digit is
    lost. One aggregate over the rows decides on all columns.
    """
    names = rows.columns
    present = [F.when(~quoted(c).isin(*missing), quoted(c)) for c in names]
    counts = []
    for i, c in enumerate(present):
        whole = c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull()
        counts += [F.count(c).alias(f"n{i}"), F.count_if(whole).alias(f"whole{i}"),
                   F.count_if(whole | c.rlike(DECIMAL_NUMBER)).alias(f"number{i}")]
    found = rows.agg(*counts).first()
    typed = []
    for i, (name, c) in enumerate(zip(names, present, strict=True)):
        n = found[f"n{i}"]
        kind = "bigint" if found[f"whole{i}"] == n else "double" if found[f"number{i}"] == n else "string"
        typed.append(c.cast(kind if n else "string").alias(name))
    return rows.select(*typed)


def load_untyped_csv(spark: SparkSession, path: str, missing: tuple[str, ...] = ("", "NA", "NaN")) -> DataFrame:
    """Read files written by :func:`stage_csv` without a schema: names from the header, types from the values."""
    rows = spark.read.options(**EXACT_CSV, multiLine=True).csv(path)
    return infer_types(rows, missing)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table.

    Reading the written table back cuts the lineage, so later branches reuse
    the stored rows instead of recomputing the whole plan. Existing data at
    ``path`` is never replaced; the write fails instead.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored results, from ``spark.checkpoint.dir``.

    The setting is read from the session (or the SparkContext's checkpoint
    directory). When neither is set and Spark runs in local mode, a fresh
    scratch folder on this machine - the only machine - is used. On a
    cluster without the setting this raises, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            try:
                root = spark.conf.get("spark.checkpoint.dir")
            except Exception:
                root = None
        if not root and sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` reliably under the checkpoint folder and continue from the stored rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the shared checkpoint folder (see :func:`checkpoint_root`)."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "tessera", *parts])


def lasting_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that later applications with the same ``spark.checkpoint.dir`` find again.

    Spark gives each application a checkpoint folder of its own below that setting, so this one lies beside it.
    """
    return "/".join([checkpoint_root(spark).rstrip("/").rpartition("/")[0], "tessera", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-reused folder under :func:`work_dir` for one run's scratch tables."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column; one NaN would poison ``avg``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def quoted(name: str) -> Column:
    """Column reference that works for names holding dots, spaces or symbols."""
    return F.col(f"`{name}`")

