"""Read CSV files as numbered rows of string cells, to support exports with varying column order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ullage.operators.joins import attach
from ullage.sources.files import escape_glob_path
from ullage.sources.workspace import cached

FILE_COL = "file"
FILE_NO_COL = "file_no"

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)'
_CELL_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf"\A(?:{_CELL_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z"

# A file split may start outside or inside quotes, so its lines are first scanned for both states.
_QUOTE_STATES = ("outside", "inside")
_SPLIT_KEY = [FILE_NO_COL, "split"]
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def stream_paths(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "*.csv",
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the paths of matching files under a directory, without opening the files."""
    return (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        # Copied historical exports keep their modification times; Spark skips old files by default.
        .option("maxFileAge", "36500d")
        .load(escape_glob_path(str(source_dir)))
        .select("path")
    )


@contextmanager
def read_rows(spark: SparkSession, paths: Sequence[str]) -> Iterator[DataFrame]:
    """Yield CSV records with ``file``, ``file_no``, ``row_no`` (the header is 1) and ``cells``.

    Quoted cells may contain commas, doubled quotes and line breaks; empty lines are skipped. Files
    are read once, as lines, and large files are split across tasks. Spark's built-in CSV reader
    needs the maximum column count up front, and reads each multiline file in a single task.
    """
    lines = spark.read.text([escape_glob_path(path) for path in paths]).select(
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )
    with (
        cached(
            _trace_split_quote_states(lines).withColumn(
                FILE_NO_COL, F.xxhash64(FILE_COL)
            )
        ) as line_states,
        cached(_resolve_split_start_states(line_states)) as start_states,
    ):
        yield _records(attach(line_states, start_states, _SPLIT_KEY, "inner"))


def _trace_split_quote_states(lines: DataFrame) -> DataFrame:
    """Add each line's quote state (``open``) and running ``records`` count, per split start state."""
    split_window = (
        Window.partitionBy(FILE_COL, "split")
        .orderBy("position")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    line = F.col("value")
    has_quotes = F.col("value").contains('"')
    opens_quote = has_quotes & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_open = ~has_quotes | F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
    line_states = _with_quote_state(lines, opens_quote, stays_open, split_window)
    record_counts = {
        f"records_{state}": F.count_if(~F.col(f"open_{state}") & (line != "")).over(
            split_window
        )
        for state in _QUOTE_STATES
    }
    return line_states.withColumns(
        {**record_counts, "position": F.count("*").over(split_window)}
    )


def _with_quote_state(
    chunks: DataFrame,
    opens_quote: Column,
    stays_open: Column,
    cumulative_window: WindowSpec,
) -> DataFrame:
    """Flag whether a quoted cell is open before and after each text chunk, per start state.

    A chunk either preserves the state, toggles it, or sets it unconditionally. The current state
    is therefore the last one set, flipped once for each toggle since.
    """
    toggle_count = F.count_if(F.col("opens") & ~F.col("stays_open")).over(
        cumulative_window
    )
    reset_offset = F.expr("CASE WHEN opens = stays_open THEN int(opens) - flips END")
    previous_row_window = cumulative_window.rowsBetween(-1, -1)
    return (
        chunks.withColumns({"opens": opens_quote, "stays_open": stays_open})
        .withColumn("flips", toggle_count)
        .withColumn(
            "base", F.last(reset_offset, ignorenulls=True).over(cumulative_window)
        )
        .withColumns(
            {
                f"open_{state}": (
                    F.col("flips") + F.coalesce("base", F.lit(start_parity))
                )
                % 2
                == 1
                for start_parity, state in enumerate(_QUOTE_STATES)
            }
        )
        .withColumns(
            {
                f"was_open_{state}": F.coalesce(
                    F.max(f"open_{state}").over(previous_row_window),
                    F.lit(start_parity == 1),
                )
                for start_parity, state in enumerate(_QUOTE_STATES)
            }
        )
        .drop("opens", "stays_open", "flips", "base")
    )


def _resolve_split_start_states(line_states: DataFrame) -> DataFrame:
    """Resolve each split's start state and count the records in its file that end before it."""
    last_lines = line_states.groupBy(_SPLIT_KEY).agg(
        *(
            F.max_by(f"{prefix}_{state}", "position").alias(f"{prefix}_{state}")
            for prefix in ("open", "records")
            for state in _QUOTE_STATES
        )
    )
    file_window = (
        Window.partitionBy(FILE_NO_COL).orderBy("split").rowsBetween(*_CUMULATIVE_FRAME)
    )
    record_offset = F.sum(_select_by_start_state("records")).over(
        file_window
    ) - _select_by_start_state("records")
    return (
        _with_quote_state(
            last_lines, F.col("open_outside"), F.col("open_inside"), file_window
        )
        .withColumn("starts_inside", F.col("was_open_outside"))
        .select(*_SPLIT_KEY, "starts_inside", record_offset.alias("earlier_records"))
    )


def _select_by_start_state(prefix: str) -> Column:
    return F.expr(f"if(starts_inside, {prefix}_inside, {prefix}_outside)")


def _records(lines: DataFrame) -> DataFrame:
    """Assemble lines into parsed records, shuffling only the few multiline records."""
    row_no = (
        F.col("earlier_records")
        + _select_by_start_state("records")
        + _select_by_start_state("open").cast("int")
    )
    numbered_lines = lines.withColumn("row_no", row_no.cast("int"))
    is_fragment = _select_by_start_state("open") | _select_by_start_state("was_open")
    fragments = F.sort_array(F.collect_list(F.struct("split", "position", "value")))[
        "value"
    ]
    record_key = [FILE_COL, FILE_NO_COL, "row_no"]
    multiline_records = (
        numbered_lines.where(is_fragment)
        .groupBy(record_key)
        .agg(F.array_join(fragments, "\n"))
    )
    single_line_records = numbered_lines.where(
        ~is_fragment & (F.col("value") != "")
    ).select(*record_key, "value")
    return single_line_records.union(multiline_records).select(
        *record_key, _split_cells(F.col("value")).alias("cells")
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, rf'\A{_QUOTED_TEXT_PATTERN}"', "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    matched_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    plain_cells = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(matched_cells, unquote)).otherwise(
        plain_cells
    )
