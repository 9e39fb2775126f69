"""Remove lines that many documents share, such as menus and notices.

Lines are exploded and hashed, documents are counted per hash, and documents
are put together again from the positions of the lines that stay.  Everything
runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm.rows import ASCII_SPACE, read_table, row_key
from quakelake.sources.workspace import materialise

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The form in which lines are compared: trimmed, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), UPPER, LOWER)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its lines sorted out.

    Columns: ``row`` (all input columns, whatever their names), ``n_lines``,
    ``n_dropped`` and ``kept`` (the text of the lines that stay).  A line goes
    from every document when its key has at least ``min_chars`` characters and
    at least ``min_docs`` documents hold it.

    A NULL or empty text is one empty line.  Each row counts as a document,
    repeated rows and repeated ids too.  A document that loses all its lines
    stays with an empty text.  An empty table gives an empty table.
    """
    rows = docs.select(
        F.struct("*").alias("row"), row_key(docs[id_col], docs[text_col]).alias("key")
    )

    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(
            F.length(key) >= min_chars,
            F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")),
        )

    keys = materialise(
        rows.select("key", F.transform(_lines(F.col("row")[text_col]), hashed).alias("lines")),
        "line-keys",
    )
    common = (
        keys.select(F.explode(F.array_distinct("lines")).alias("line"))
        .where("line IS NOT NULL")
        .groupBy("line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_docs)
        .select("line")
    )
    # Stored first, they are an input of the join like any other, and Spark can split a frequent line.
    common = materialise(common, "common-lines")
    # Positions of the lines that go; repeated rows name the same ones again.
    dropped = (
        keys.select("key", F.posexplode("lines").alias("pos", "line"))
        .where("line IS NOT NULL")
        .join(common, "line")
        .groupBy("key")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    lines = _lines(F.col("row")[text_col])
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.array_except(places, F.coalesce("dropped", F.array().cast("array<int>")))
    return (
        rows.join(dropped, "key", "left")
        .select("row", lines.alias("lines"), "dropped")
        .select("row", "lines", stay.alias("stay"))
        .select(
            "row",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("stay")).cast("long").alias("n_dropped"),
            F.array_join(F.transform("stay", lambda i: F.col("lines")[i]), "\n").alias("kept"),
        )
    )


def common_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its lines, how many go, and a digest of the text that stays."""
    done = drop_common_lines(read_table(spark, data_dir, "documents"))
    return done.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_lines",
        "n_dropped",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_common_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the text of the lines that stay, and ``n_chars``, if there, brought in line."""
    row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType))
    return drop_common_lines(docs).select(row.alias("row")).select("row.*")
