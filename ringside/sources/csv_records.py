"""Read CSV files of any size as chunks of about 1 MB, in both batch and streaming jobs.

Lines are read with Spark's text source, so any file system Spark supports works and large files are
split across tasks. Lines are joined into one record when a quoted field spans them. Each file
yields one or more *chunks*: rows with its ``header``, some complete ``records``, and a ``fault`` if
those are unusable. Text after an unclosed quote is preserved in full, in chunks numbered by
``part``. As usual in Spark, files whose names start with ``_`` or ``.`` are ignored.
"""

import io
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_CHARS = 1 << 20
CHUNK_SCHEMA = "header string, records array<string>, fault string, part int"

# RFC 4180. A field is quoted only if its first character is a quote.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}"?)?+[^,]*+'
_UNCLOSED_QUOTE_PATTERN = re.compile(rf'(?:{FIELD},)*+"{QUOTED_TEXT}'.encode())

_IS_CSV = "endswith(lower({}), '.csv')"
_UNCLOSED_QUOTE_ERROR = "unclosed quote"

# The text source strips line feeds and the BOM. Counting one line feed per line, a file with no
# trailing newline measures one byte over its actual size, or two bytes under if it has a BOM.
_EXCESS_WITHOUT_LINE_FEED = (1, -2)

# A record's text, and whether its last quote is closed.
Record = tuple[str, bool]


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` into chunks identified by ``file_path``."""
    text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    # Empty files produce no rows, so get their paths from Spark's existing file listing.
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        text._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths = DataFrame(
        spark._jsparkSession.createDataset(input_files, encoder).toDF(), spark
    )
    return read_lines(_lines_with_splits(text), paths)


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving under ``folder``, as input for ``read_lines``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.options(**options)
    return _lines_with_splits(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def read_lines(lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Build materialized chunks from the ``lines`` of the files in single-column ``paths``.

    File names must end in ``.csv`` (case-insensitive).
    """
    split_type = (
        "struct<file_size: bigint, start: bigint, size: bigint, ends: array<boolean>>"
    )
    parsed = _map_rows(
        lines, _first_pass, f"file_path string, {CHUNK_SCHEMA}, split {split_type}"
    )
    parsed = materialize(parsed, "pieces")
    chunks = parsed.where("split IS NULL").drop("split")
    splits = parsed.where("split IS NOT NULL").select("file_path", "split.*")
    if not splits.isEmpty():
        # This filter does not prune any files, so Spark plans the same splits as in the first pass.
        chunks = chunks.union(
            _read_multi_split_files(lines.where("NOT is_whole"), splits)
        )

    normalized_path_sql = "regexp_replace(path, '^([^:]+):///', '$1:/') AS file_path"
    paths = paths.toDF("path").selectExpr(normalized_path_sql)
    error_sql = f"IF({_IS_CSV.format('file_path')}, NULL, 'not a CSV file')"
    unread_paths = paths.join(
        chunks.select("file_path").distinct(), "file_path", "left_anti"
    )
    return chunks.union(
        unread_paths.selectExpr("file_path", "NULL", "array()", error_sql, "0")
    )


def read_contents(archive: DataFrame) -> DataFrame:
    """Parse the ``content`` column of an archive table into chunks identified by ``file_id``."""
    contents = archive.selectExpr(
        "bigint(file_id)", "binary(coalesce(content, '')) AS content"
    )
    return _map_rows(contents, _parse_archived_files, f"file_id bigint, {CHUNK_SCHEMA}")


def _lines_with_splits(text: DataFrame) -> DataFrame:
    """Tag each line with its input *split*: the byte range from ``start`` that one task reads."""
    return text.where(_IS_CSV.format("_metadata.file_path")).selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length = _metadata.file_size AS is_whole",
        "binary(value) AS line",
    )


def _read_multi_split_files(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Read multi-split files into chunks, shuffling only records that cross split boundaries."""
    schema = """file_path string, place struct<start: bigint, n: int>, records array<string>,
        opens boolean, closes boolean"""
    parse_partition = partial(_second_pass, _find_irregular_splits(splits))
    parsed = materialize(_map_rows(lines, parse_partition, schema), "splits")

    # A record that does not start and end in the same row is a sequence of consecutive fragments.
    fragments = parsed.where("NOT (opens AND closes)")
    fragment_groups = derive(
        fragments, run="count_if(opens) OVER (PARTITION BY file_path ORDER BY place)"
    )
    group_window = "OVER (PARTITION BY file_path, run {})".format
    part_sql = f"IF(bool_or(closes) {group_window('')}, NULL, row_number() {group_window('ORDER BY place')} - 1)"
    fragment_groups = fragment_groups.selectExpr(
        "file_path", "place", "run", f"{part_sql} AS part"
    )
    reassembled = aggregate_by(
        fragments.join(fragment_groups, ["file_path", "place"]),
        ["file_path", "run", "part"],
        place="min(place)",
        records="array(concat_ws('', sort_array(collect_list(struct(place, records[0] t))).t))",
    )
    chunks = reassembled.unionByName(
        parsed.where("opens AND closes"), allowMissingColumns=True
    )

    first_record_sql = "min(struct(place, records[0] AS header))"
    headers = aggregate_by(
        chunks.where("part IS NULL"), ["file_path"], first=first_record_sql
    )
    return salted_join(chunks, materialize(headers, "headers"), "file_path").selectExpr(
        "file_path",
        "first.header",
        "IF(place = first.place, slice(records, 2, size(records)), records)",
        f"nvl2(part, '{_UNCLOSED_QUOTE_ERROR}', NULL)",
        "coalesce(part, 0)",
    )


def _find_irregular_splits(
    splits: DataFrame,
) -> dict[tuple[str, int], tuple[bool, bool]]:
    """Collect splits that start inside quotes or lack a trailing newline (at most one per task).

    ``ends`` holds a split's final quote state for each possible initial state. Chaining these
    transitions in file order gives the actual initial state of each split.
    """
    preceding_window = """OVER (
        PARTITION BY file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    # A split either preserves the quote state, inverts it, or resets it to a fixed value.
    splits = derive(
        splits, flipped=f"count_if(ends[0] AND NOT ends[1]) {preceding_window} % 2 = 1"
    )
    last_reset_sql = f"last(IF(ends[0] = ends[1], ends[0] != flipped, NULL), true) {preceding_window}"
    size_diff_sql = "sum(size) OVER (PARTITION BY file_path) - file_size"
    is_last_sql = "start = max(start) OVER (PARTITION BY file_path)"
    irregular_splits = derive(
        splits,
        quoted=f"coalesce({last_reset_sql}, false) != flipped",
        bare=f"{is_last_sql} AND {size_diff_sql} IN {_EXCESS_WITHOUT_LINE_FEED}",
    ).where("quoted OR bare")
    return {
        (row.file_path, row.start): (row.quoted, row.bare)
        for row in irregular_splits.collect()
    }


def _map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows in order, with one batch per large output row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns]
            for b in batches
        )
        for row in func(row for batch in columns for row in zip(*batch)):
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _group_by_split(
    rows: Iterable[tuple],
) -> Iterator[tuple[str, int, int, bool, Iterator[bytes]]]:
    for split, lines in groupby(rows, itemgetter(0, 1, 2, 3)):
        yield *split, (row[-1] + b"\n" for row in lines)


def _parse_archived_files(rows: Iterable[tuple]) -> Iterator[tuple]:
    for file_id, content in rows:
        lines = io.BytesIO(content.removeprefix("\N{BOM}".encode()))
        yield from ((file_id, *chunk) for chunk in _iter_chunks(_iter_records(lines)))


def _first_pass(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Parse single-split files into chunks, and emit the final quote states of all other splits."""
    for path, file_size, start, is_whole_file, lines in _group_by_split(rows):
        if is_whole_file:
            lines = _trim_final_newline(
                lines, lambda size: size - file_size in _EXCESS_WITHOUT_LINE_FEED
            )
            yield from (
                (path, *chunk, None) for chunk in _iter_chunks(_iter_records(lines))
            )
            continue
        size, end_states = 0, [False, True]
        for line in lines:
            size, end_states = size + len(line), [
                _ends_in_quotes(line, quoted) for quoted in end_states
            ]
        yield path, None, None, None, None, (file_size, start, size, end_states)


def _second_pass(unusual: dict, rows: Iterable[tuple]) -> Iterator[tuple]:
    for path, _, start, _, lines in _group_by_split(rows):
        quoted, lacks_newline = unusual.get((path, start), (False, False))
        batches = _batch_records(
            _iter_records(_trim_final_newline(lines, lambda _: lacks_newline), quoted),
            opens=not quoted,
        )
        yield from ((path, (start, i), *batch) for i, batch in enumerate(batches))


def _trim_final_newline(
    lines: Iterator[bytes], should_trim: Callable[[int], bool]
) -> Iterator[bytes]:
    """Strip the last line's newline if ``should_trim`` is true for the total size in bytes."""
    size = len(last_line := next(lines))
    for line in lines:
        yield last_line
        last_line, size = line, size + len(line)
    yield last_line[:-1] if should_trim(size) else last_line


def _ends_in_quotes(line: bytes, starts_quoted: bool) -> bool:
    if b'"' not in line:
        return starts_quoted
    return bool(_UNCLOSED_QUOTE_PATTERN.fullmatch(b'"' * starts_quoted + line))


def _iter_records(lines: Iterable[bytes], quoted: bool = False) -> Iterator[Record]:
    """Yield each non-empty record without its trailing LF or CRLF. A lone CR is ordinary text."""
    buffer = []
    for line in lines:
        quoted = _ends_in_quotes(line, quoted)
        buffer.append(
            line if quoted else line.removesuffix(b"\r\n").removesuffix(b"\n")
        )
        if not quoted:
            if text := b"".join(buffer):
                yield text.decode(errors="replace"), True
            buffer = []
    if buffer:
        yield b"".join(buffer).decode(errors="replace"), False


def _batch_records(
    records: Iterable[Record], opens: bool = True
) -> Iterator[tuple[list[str], bool, bool]]:
    """Batch complete records and fragment partial ones, flagging where records start and end."""
    buffer, size = [], 0
    for text, closes in records:
        if buffer and (size >= PIECE_CHARS or not closes):
            yield buffer, True, True
            buffer, size = [], 0
        if opens and closes:
            buffer.append(text)
            size += len(text)
            continue
        for offset in range(0, len(text), PIECE_CHARS):
            is_last = offset + PIECE_CHARS >= len(text)
            yield [
                text[offset : offset + PIECE_CHARS]
            ], opens and offset == 0, closes and is_last
        opens = True
    if buffer:
        yield buffer, True, True


def _iter_chunks(records: Iterator[Record]) -> Iterator[tuple]:
    """Yield the chunks of an entire file. Always yields at least one."""
    header, has_header = next(records, (None, False))
    batches, part = _batch_records(records), 0
    for texts, _, closes in chain([next(batches, ([], True, True))], batches):
        yield header if has_header else None, texts, (
            None if closes else _UNCLOSED_QUOTE_ERROR
        ), part
        part += not closes
