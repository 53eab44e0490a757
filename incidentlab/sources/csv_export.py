"""Gzip CSV export with a read-back verification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITE = {"header": True, "compression": "gzip", "quote": '"', "escape": '"',
          "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": False,
          "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}
# An empty field is null and a quoted empty field is an empty string; the mark stands for the
# former while a line is parsed.
_NULL = "\x00"
_READ = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
         "nullValue": _NULL, "emptyValue": "", "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False, "inferSchema": False, "mode": "PERMISSIVE"}


def _text_fingerprint(df: DataFrame, cols: list[str]) -> int:
    row = df.agg(F.sum(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit(_NULL))
                                   for c in cols]).cast("decimal(38,0)")).alias("h")).first()
    return row["h"]


def export_and_verify(spark: SparkSession, df: DataFrame, path: str,
                      key: str = "case_number") -> DataFrame:
    """Write ``df`` as gzip CSV under ``path``, read it back and verify it.

    Fails when the read-back rows, columns, keys or text differ from what was written.
    """
    df = df.persist()
    rows_written = df.count()
    df.write.mode("overwrite").options(**_WRITE).csv(path)
    back = spark.read.options(**_READ).csv(path)
    stats = back.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("k")).first()
    columns_read = len(back.columns)
    ok = (stats["n"] == rows_written == stats["k"]) and columns_read == len(df.columns)
    if ok:
        ok = _text_fingerprint(df, df.columns) == _text_fingerprint(back, df.columns)
    df.unpersist()
    if not ok:
        raise RuntimeError(f"CSV export at {path} does not read back the same rows")
    return spark.createDataFrame(
        [(rows_written, stats["n"], columns_read, stats["k"], ok)],
        "rows_written bigint, rows_read bigint, columns_read int, "
        "distinct_keys_read bigint, ok boolean")
