"""Declared schemas and readers for the transaction-risk tables.

Every table is read with its declared schema (never an inferred one), so a
delivery with a drifted type fails at read time instead of mid-pipeline, and
Parquet column pruning / filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions.columns import V_COLUMNS
from cardrisk.session import stored

CARD_TXNS_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType()), T.StructField("ingest_ts", T.TimestampType()),
     T.StructField("Time", T.DoubleType())]
    + [T.StructField(v, T.DoubleType()) for v in V_COLUMNS]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("merchant_id", T.StringType()),
       T.StructField("entry_mode", T.StringType()), T.StructField("card_present", T.StringType()),
       T.StructField("Class", T.IntegerType())]
)

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_ref", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCORING_LOG_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("pod", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("fraud_count", T.IntegerType()),
    T.StructField("latency_s", T.DoubleType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

LIVE_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

MODEL_VERSIONS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("params", T.StructType([
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("scale_pos_weight", T.DoubleType()),
    ])),
])

SCHEMAS = {
    "card_txns": CARD_TXNS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "scoring_log": SCORING_LOG_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "live_scores": LIVE_SCORES_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


CSV_FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: What the reader puts for a quoted empty field, to tell it from a missing one.
QUOTED_EMPTY = "\ue000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header that :func:`read_csv` reads back unchanged: NULL is an empty field, empty text is quoted."""
    df.write.options(**CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, name: str, required: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The rows of CSV files as the table ``name``, and the lines that do not fit its types (``line``).

    Columns are found by the header's names, whatever their order; a column that the files lack is NULL, unless it is
    ``required``: then the files are refused. Quoted values may span lines. Tables with nested columns have no CSV form.
    """
    header = spark.read.options(**CSV_FORMAT).option("multiLine", True).csv(path).columns
    absent = [c for c in required if c not in header]
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    declared = {f.name: f for f in SCHEMAS[name]}
    schema = T.StructType([declared.get(c, T.StructField(c, T.StringType())) for c in header] + [T.StructField("__line", T.StringType())])
    lines = stored(spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", True).option("enforceSchema", False)
                   .option("emptyValue", QUOTED_EMPTY).option("columnNameOfCorruptRecord", "__line").csv(path), "csv-lines")

    def column(field: T.StructField) -> Column:
        if field.name not in header:
            return F.lit(None).cast(field.dataType).alias(field.name)
        c = F.col(field.name)
        return F.when(c == QUOTED_EMPTY, "").otherwise(c).alias(field.name) if field.dataType == T.StringType() else c

    columns = [column(f) for f in declared.values()]
    return lines.filter("__line IS NULL").select(*columns), lines.filter("__line IS NOT NULL").select(F.col("__line").alias("line"))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    The path is the table's Parquet file or folder; new files dropped into a
    folder arrive as new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_file(spark, path):
        # A table delivered as one file: watch its folder for that file name.
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
