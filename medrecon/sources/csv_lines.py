"""Parsing delivered CSV files that are stored as raw lines.

A delivered file arrives as rows ``(file_name, delivery_id, line_no, line)``; the file is its
lines joined with line feeds in ``line_no`` order.  A quote at the start of a field opens it; any
other quote in an unquoted field is text.  A quoted field may hold line breaks, so a record can
span lines, and whether a line starts a record depends on every earlier line of the file.
Scanning a file sequentially would put each file in one task, so each line is first read both
ways, as if it began outside and as if it began inside a quoted field, and these results are
chained by a two-level parallel prefix computation:

1. inside fixed-size blocks of lines (a bounded window per block), each line learns how it begins
   if the block begins outside or inside a quoted field, with running counts of record starts;
2. a small per-block table chains the blocks (a window over blocks, one row per block);
3. joining the two gives every line its record number.

Single-line records, the vast majority, are finished right there; only lines of records that
span lines are grouped by record number to be joined.  Fields are split on commas outside
quotes, unquoted and unescaped with JVM expressions, and mapped to column names through each
file's own header, so files with reordered or missing columns still land correctly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medrecon.config import FEED_COLUMNS, FEED_EXTRA_COLUMNS

# Lines per block of the prefix scan; bounds the rows any one window partition holds.
BLOCK_LINES = 4096

_UNNAMED_HEADER = r"^_c[0-9]+$"
_BOM = "\ufeff"

# An opening quote and the text up to the closing one, where doubled quotes are text.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)'
# A field after its comma; text between a closing quote and the next comma belongs to it.
_FIELD = f",({_QUOTED}[^,]*+|[^,]*+)"
_CLOSED_FIELD = f'(^{_BOM}?|,){_QUOTED}"'
_OPEN_FIELD = f'(^{_BOM}?|,)"'


def _unquote(field: Column) -> Column:
    """One raw CSV field to its value: surrounding quotes removed, doubled quotes made single,
    and an empty field made null.  Spaces are kept."""
    inner = F.regexp_replace(F.regexp_extract(field, "^" + _QUOTED, 1), '""', '"')
    rest = F.regexp_replace(field, "^" + _QUOTED + '"?', "")
    value = F.when(field.startswith('"'), F.concat(inner, rest)).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_fields(record: Column) -> Column:
    """CSV record text to an array of field values (nulls for empty fields)."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, _unquote)


def _ends_inside(text: Column) -> Column:
    """1 if a text that begins with a field ends inside a quoted one, else 0."""
    return F.regexp_replace(text, _CLOSED_FIELD, "$1").rlike(_OPEN_FIELD).cast("int")


def _chain(steps: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Adds ``from_outside`` and ``from_inside``: how each step begins (1: inside a quoted field)
    if the first step of its partition begins outside or inside one.

    ``if_outside`` and ``if_inside`` say how a step ends for either beginning.  Where they are
    equal, the step settles the state; else it keeps or flips it.  So the state is the last
    settled one, flipped once per flipping step since.
    """
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flips = (F.col("if_outside") > F.col("if_inside")).cast("int")
    settled = F.when(
        F.col("if_outside") == F.col("if_inside"), (F.col("if_outside") + F.col("_flips")) % 2
    )
    out = steps.withColumn("_flips", F.sum(flips).over(upto))
    out = out.withColumn("_settled", F.last(settled, ignorenulls=True).over(before))
    flipped = F.col("_flips") - flips
    return out.withColumns(
        {
            "from_outside": ((F.coalesce("_settled", F.lit(0)) + flipped) % 2).cast("int"),
            "from_inside": ((F.coalesce("_settled", F.lit(1)) + flipped) % 2).cast("int"),
        }
    ).drop("_flips", "_settled")


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Groups raw lines into CSV records.

    Input columns: ``file_name, delivery_id, line_no, line``.  Output: ``file_name,
    delivery_id, first_line, text`` with one row per non-blank record.  A carriage return
    ending a line is dropped; a blank line outside quotes is no record.
    """
    df = lines.select(
        "file_name",
        "delivery_id",
        "line_no",
        F.regexp_replace("line", "\r$", "").alias("text"),
    ).withColumns({"block": F.floor(F.col("line_no") / F.lit(block_lines))})
    df = df.withColumns(
        {
            "if_outside": _ends_inside(F.col("text")),
            "if_inside": _ends_inside(F.concat(F.lit('"'), F.col("text"))),
        }
    )
    in_block = (
        Window.partitionBy("file_name", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A line that begins outside quotes starts a record.
    df = _chain(df, ["file_name", "block"], "line_no").withColumns(
        {
            "starts_outside": F.sum((F.col("from_outside") == 0).cast("long")).over(in_block),
            "starts_inside": F.sum((F.col("from_inside") == 0).cast("long")).over(in_block),
        }
    )

    def end(begin: str) -> Column:
        ends = F.when(F.col(begin) == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
        return F.max_by(ends, "line_no")

    blocks = df.groupBy("file_name", "block").agg(
        end("from_outside").alias("if_outside"),
        end("from_inside").alias("if_inside"),
        F.max("starts_outside").alias("n_outside"),
        F.max("starts_inside").alias("n_inside"),
    )
    before = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = F.when(F.col("from_outside") == 0, F.col("n_outside")).otherwise(F.col("n_inside"))
    blocks = _chain(blocks, ["file_name"], "block").select(
        "file_name",
        "block",
        (F.col("from_outside") == 0).alias("block_outside"),
        F.coalesce(F.sum(starts).over(before), F.lit(0)).alias("starts_before"),
    )

    df = df.join(blocks, ["file_name", "block"])
    begins = F.when(F.col("block_outside"), F.col("from_outside")).otherwise(F.col("from_inside"))
    record_no = F.col("starts_before") + F.when(
        F.col("block_outside"), F.col("starts_outside")
    ).otherwise(F.col("starts_inside"))
    df = df.select(
        "file_name",
        "delivery_id",
        "line_no",
        "text",
        record_no.alias("record_no"),
        ((begins == 0) & (F.col("if_outside") == 0)).alias("single"),
    )

    singles = df.where(F.col("single") & (F.col("text") != "")).select(
        "file_name", "delivery_id", F.col("line_no").alias("first_line"), "text"
    )
    multi = (
        df.where(~F.col("single"))
        .groupBy("file_name", "delivery_id", "record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
        .select(
            "file_name",
            "delivery_id",
            F.col("parts")[0]["line_no"].alias("first_line"),
            F.concat_ws("\n", F.transform("parts", lambda p: p["text"])).alias("text"),
        )
    )
    return singles.unionByName(multi)


def _header_cells(records: DataFrame) -> DataFrame:
    """First record of every file, split into raw header cells (byte-order mark removed)."""
    first = records.groupBy("file_name").agg(
        F.min("first_line").alias("header_line"),
        F.min_by("text", "first_line").alias("header_text"),
        F.min("delivery_id").alias("header_delivery"),
    )
    cells = split_fields(F.regexp_replace(F.col("header_text"), "^" + _BOM, ""))
    return first.select("file_name", "header_line", "header_delivery", cells.alias("header"))


def header_names(cells: Column) -> Column:
    """Header cells without the blank and ``_c<N>`` ones, which name no real column."""
    return F.filter(
        cells,
        lambda c: c.isNotNull() & (F.trim(c) != "") & ~c.rlike(_UNNAMED_HEADER),
    )


def _feed_lines(feed_lines: DataFrame, deliveries: DataFrame, feed: str | None) -> DataFrame:
    files = deliveries
    if feed is not None:
        files = files.where(F.col("feed") == feed)
    files = files.select("delivery_id", "file_name")
    return feed_lines.join(files, ["delivery_id", "file_name"], "left_semi")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder or glob) as ``file_name, delivery_id``
    (null), ``line_no, line``.

    Large files are read in several splits.  Lines are counted within their split and numbered from
    its first byte, which is at least the number of lines before it, so numbers rise through the
    file, with gaps.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    in_split = Window.partitionBy("file_name", "start").orderBy("id")
    return lines.select(
        "file_name",
        F.lit(None).cast("long").alias("delivery_id"),
        (F.col("start") + F.row_number().over(in_split)).alias("line_no"),
        "line",
    )


def parse_feed_files(
    feed_lines: DataFrame,
    deliveries: DataFrame,
    feed: str,
    columns: Sequence[str] | None = None,
    block_lines: int = BLOCK_LINES,
    require_columns: Sequence[str] = (),
) -> DataFrame:
    """Parses the raw delivered files of one feed into a string-typed landing table.

    Only files that ``deliveries`` lists under ``feed`` count.  The first record of each file
    is its header; each later record becomes one row holding ``file_name``, ``delivery_id``
    and ``columns`` (by default the feed's expected columns plus its known extras), matched
    to fields by header name.  Short records get nulls, surplus fields are dropped, empty
    fields are null and values keep their spaces.  Repeated records stay repeated.  Files
    whose header lacks any of ``require_columns`` are left out.
    """
    if columns is None:
        columns = FEED_COLUMNS[feed] + FEED_EXTRA_COLUMNS.get(feed, ())
    return parse_lines(
        _feed_lines(feed_lines, deliveries, feed), columns, block_lines, require_columns
    )


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str],
    block_lines: int = BLOCK_LINES,
    require_columns: Sequence[str] = (),
) -> DataFrame:
    """Rows of CSV files given as lines ``file_name, delivery_id, line_no, line``, each file
    mapped to ``columns`` by its own header; see :func:`parse_feed_files`."""
    return parse_records(assemble_records(lines, block_lines), columns, require_columns)


def parse_records(records: DataFrame, columns: Sequence[str], require_columns: Sequence[str] = ()) -> DataFrame:
    """Rows of CSV files given as the records of :func:`assemble_records`."""
    headers = _header_cells(records)
    data = records.join(headers.drop("header_delivery"), "file_name").where(
        F.col("first_line") != F.col("header_line")
    )
    if require_columns:
        wanted = F.array(*[F.lit(c) for c in require_columns])
        data = data.where(F.forall(wanted, lambda c: F.array_contains(F.col("header"), c)))
    data = data.select("file_name", "delivery_id", "header", split_fields(F.col("text")).alias("f"))
    out = []
    for name in columns:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at(F.col("f"), pos)).alias(name))
    return data.select("file_name", "delivery_id", *out)


def file_headers(
    feed_lines: DataFrame, deliveries: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """One row per delivered raw file: ``file_name, delivery_id, names`` where ``names`` are
    the usable header names of its first record."""
    records = assemble_records(
        feed_lines.select("file_name", "delivery_id", "line_no", "line"), block_lines
    )
    return _header_cells(records).select(
        "file_name",
        F.col("header_delivery").alias("delivery_id"),
        header_names(F.col("header")).alias("names"),
    )


def count_file_records(
    feed_lines: DataFrame, deliveries: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Data records per raw file (header excluded): ``file_name, delivery_id, records``."""
    records = assemble_records(_feed_lines(feed_lines, deliveries, None), block_lines)
    headers = _header_cells(records).select("file_name", "header_line")
    return (
        records.join(headers, "file_name")
        .where(F.col("first_line") != F.col("header_line"))
        .groupBy("file_name", "delivery_id")
        .agg(F.count(F.lit(1)).alias("records"))
    )
