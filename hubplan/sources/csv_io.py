"""CSV sinks and sources in UTF-8 (with byte-order mark) and the legacy Korean encoding.

Java's ``cp949`` charset differs from the Windows code page on some syllables; the
``x-windows-949`` charset reads and writes every Hangul syllable intact, so CP949 is
mapped to it. Spark accepts it only with ``spark.sql.legacy.javaCharsets`` enabled,
which the reader and writer set on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
_JAVA_CHARSETS = {"cp949": "x-windows-949", "euc-kr": "x-windows-949", "utf-8": "UTF-8",
                  "utf-8-sig": "UTF-8"}


def java_charset(encoding: str) -> str:
    return _JAVA_CHARSETS.get(encoding.lower(), encoding)


def _allow_legacy_charsets(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def legacy_text(df: DataFrame) -> DataFrame:
    """Text columns made representable in CP949.

    The code page has no no-break space, so it becomes a plain space; any other
    character the code page cannot hold makes the export fail instead of being
    silently replaced by '?'.
    """
    _allow_legacy_charsets(df.sparkSession)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    out = df.select(*[F.replace(F.col(c), F.lit("\u00a0"), F.lit(" ")).alias(c) if c in strings else F.col(c)
                      for c in df.columns])
    require_encodable(out)
    return out


def require_encodable(df: DataFrame) -> None:
    """Fail if any text column holds a character that CP949 lacks."""
    _allow_legacy_charsets(df.sparkSession)
    cs = java_charset("cp949")
    changed = [F.coalesce(F.decode(F.encode(F.col(f.name), cs), cs) != F.col(f.name), F.lit(False))
               for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    bad = df.agg(F.count_if(F.greatest(*changed, F.lit(False), F.lit(False))).alias("bad")).first()["bad"]
    if bad:
        raise ValueError(f"{bad} rows hold characters that CP949 cannot encode")


def write_csv(df: DataFrame, path: str, encoding: str = "utf-8-sig", mode: str = "errorifexists") -> None:
    """Write with a header. ``utf-8-sig`` prefixes the byte-order mark to the header line;
    ``cp949`` goes through :func:`legacy_text`. An existing target is refused unless the
    caller passes another mode."""
    _allow_legacy_charsets(df.sparkSession)
    out = legacy_text(df) if java_charset(encoding) == java_charset("cp949") else df
    if encoding.lower() == "utf-8-sig" and df.columns:
        first = df.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    (out.write.mode(mode).option("header", True).option("encoding", java_charset(encoding))
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def _starts_with_bom(spark: SparkSession, file: str) -> bool:
    """Whether a file begins with the UTF-8 byte-order mark (reads its first three bytes).

    Hadoop's line reader drops a leading mark, so it is checked on the file itself.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        head = [stream.read() for _ in range(3)]
    finally:
        stream.close()
    return head == [0xEF, 0xBB, 0xBF]


def file_encodings(spark: SparkSession, path: str, prefer: tuple[str, ...] = ("cp949", "utf-8")) -> list[tuple[str, str]]:
    """(file, encoding) per file under ``path``.

    ``utf-8-sig`` when the file starts with a byte-order mark. Otherwise validity of
    the bytes decides: a legacy-encoded Hangul file is never valid UTF-8, and a UTF-8
    Hangul file is not valid CP949; a pure ASCII file reads the same either way and
    takes the first preference. The validity check is one distributed pass over the
    lines; only one row per file comes back.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file"), "value")
    stats = lines.groupBy("file").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("utf8_ok"),
        F.bool_and(~F.col("value").rlike("[^\\x00-\\x7F]")).alias("ascii"),
    ).collect()
    out = []
    for r in stats:
        if r["utf8_ok"] and _starts_with_bom(spark, r["file"]):
            enc = "utf-8-sig"
        elif r["ascii"]:
            enc = prefer[0].lower()
        elif r["utf8_ok"]:
            enc = "utf-8"
        else:
            enc = "cp949"
        out.append((r["file"], enc))
    return out


def read_csv_any(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 prefer: tuple[str, ...] = ("cp949", "utf-8")) -> DataFrame:
    """Read CSV files with headers whose encoding is not given, one read per encoding found.

    Adds ``source_encoding``. Values are read as text unless a schema is given; a
    byte-order mark never reaches a column name.
    """
    _allow_legacy_charsets(spark)
    by_enc: dict[str, list[str]] = {}
    for file, enc in file_encodings(spark, path, prefer):
        by_enc.setdefault(enc, []).append(file)
    frames = []
    for enc, files in sorted(by_enc.items()):
        reader = (spark.read.option("header", True).option("encoding", java_charset(enc))
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.csv(files)
        df = df.toDF(*[c.lstrip(BOM) for c in df.columns])
        frames.append(df.withColumn("source_encoding", F.lit(enc)))
    if not frames:
        raise FileNotFoundError(f"no CSV files under {path}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _text_reader(spark: SparkSession, encoding: str, null_text: str):
    _allow_legacy_charsets(spark)
    return spark.read.option("encoding", java_charset(encoding)).option("nullValue", null_text).option("escape", '"')


def read_csv(spark: SparkSession, path: str, encoding: str = "utf-8", null_text: str = "") -> DataFrame:
    """CSV with a header, all values as text; column names lose a byte-order mark and surrounding spaces."""
    df = _text_reader(spark, encoding, null_text).option("header", True).csv(path)
    return df.toDF(*[c.lstrip(BOM).strip() for c in df.columns])


def read_csv_positional(spark: SparkSession, path: str, columns: list[str], encoding: str = "utf-8", null_text: str = "") -> DataFrame:
    """CSV without a header, all values as text, columns named by position."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _text_reader(spark, encoding, null_text).schema(schema).csv(path)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast to the types of the schema; a value that does not fit stops the job."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
