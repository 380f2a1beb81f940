"""Readers for the exports in their delivered file formats (CSV and JSON).

* CSV exports (transactions, cards, cardholders) have a header row; fields may
  hold doubled quotes and commas, so the quote is also the escape character.
  Columns are read as text and cast by name to the declared schema; an
  explicit read schema would bind by position and silently ignore the header.
* The fraud-label feed is one JSON object ``{"target": {"<id>": "Yes", ...}}``.
  Parsed as JSON it is a single record handled by one task, so it is read as
  text split at each quote that a comma follows; the file splits across tasks
  like any text file.  Such a quote may also lie inside a text or open one.
  The number of quotes before a piece, added up over the file's splits, tells
  whether it starts inside a text; if so it is joined to the piece before.
  Each joined piece is then parsed as an object of its own.
* The merchant category lookup is a small JSON object ``{"<code>": "<text>"}``
  read as a map and exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.joins import write_and_read
from cardwatch.operators.ordered import running_totals
from cardwatch.session import scratch_path
from cardwatch.sources.tables import RAW_SCHEMAS

# Texts read as missing values, in addition to the empty field.
DEFAULT_NULL_TOKENS = ("",)

# What opens the label object, and its last value (group 1) with what closes it.
LABELS_START = r'^\s*\{\s*"target"\s*:\s*\{'
LABELS_END = r'(:\s*(?:"(?:[^"\\]++|\\.)*+"|null)|^)\s*\}\s*\}\s*$'


def read_csv_export(spark: SparkSession, path: str, table: str,
                    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS, multi_line: bool = False) -> DataFrame:
    """Read a CSV export with a header and bind its columns by name to ``table``'s schema.

    Every field whose text is one of ``null_tokens`` becomes NULL.  Set ``multi_line``
    for files with line breaks inside quoted fields; one task then reads each file whole.
    """
    text = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("inferSchema", False).csv(path))
    schema = RAW_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    tokens = list(null_tokens)

    def field(name: str, data_type):
        c = F.col(f"`{name}`")
        c = F.when(~c.isin(tokens), c) if tokens else c
        return c.cast(data_type).alias(name)
    return text.select([field(f.name, f.dataType) for f in schema.fields])


def _whole_entries(pieces: DataFrame) -> DataFrame:
    """Join pieces (``value``) of text files split at ``",`` that a split cut inside a quoted text."""
    # Without escaped characters; a backslash that is left escapes the quote of the separator.
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    quotes = F.length(plain) - F.length(F.replace(plain, F.lit('"'), F.lit(""))) + F.when(plain.endswith("\\"), 0).otherwise(1)
    placed = write_and_read(pieces.select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), quotes.alias("quotes")), scratch_path(pieces.sparkSession, "pieces"))
    order = [F.col("place")]
    counted = running_totals(placed, order, ["quotes"], partition_by=["file"], bucket="split")
    starts = counted.withColumn("starts", (F.col("before_quotes") % 2 == 0).cast("long"))
    numbered = running_totals(starts, order, ["starts"], partition_by=["file"], bucket="split")
    parts = F.sort_array(F.collect_list(F.struct("split", "place", "value")))
    return numbered.groupBy("file", (F.col("before_starts") + F.col("starts")).alias("entry")).agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), '",').alias("value"))


def read_label_object(spark: SparkSession, path: str) -> DataFrame:
    """Read the label object as rows (transaction_id text, fraud_label text or NULL).

    ``path`` may be a folder of several such objects, each in a file of its own.
    """
    pieces = _whole_entries(spark.read.option("lineSep", '",').text(path))
    piece = F.regexp_replace("value", LABELS_START, "")
    entries = F.when(piece.rlike(LABELS_END), F.regexp_replace(piece, LABELS_END, "$1")).otherwise(F.concat(piece, F.lit('"')))
    parsed = F.from_json(F.concat(F.lit("{"), entries, F.lit("}")), "map<string,string>", {"mode": "FAILFAST"})
    return pieces.select(F.explode(parsed).alias("transaction_id", "fraud_label"))


def read_lookup_object(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat JSON object of code to description as rows (code, description)."""
    obj = spark.read.option("wholetext", True).text(path)
    parsed = obj.select(F.from_json("value", "map<string,string>").alias("m"))
    return parsed.select(F.explode("m").alias("code", "description"))
