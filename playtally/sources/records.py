"""Splittable reader for multiline CSV files, so that parallelism scales with file size.

A task that starts in the middle of a file cannot know whether it starts inside a quoted value. The files are
therefore scanned in two passes over the same splits:

1. For both possible start states, each split counts the records that begin in it and checks whether it ends inside
   quotes. A prefix scan over these statistics gives each split its actual start state and line and record offsets.
2. Each split assembles its lines into numbered records and parses them into fields. Only the few records that cross
   a boundary are shuffled.

A quote opens a value only at the start of a field, so a stray quote in unquoted text does not affect the quote state.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    collect_list,
    expr,
    get,
    isnotnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)

from playtally.functions.parsing import split_csv_line, csv_text, parse_text
from playtally.operators.joins import lookup_join
from playtally.session import default_settings
from playtally.sources.schema import TEXT, Table
from playtally.sources.scratch import materialize

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED = '(?:[^"]|"")*'
_UNQUOTED = '(?:[^",][^,]*)?'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"{_QUOTED}'
# Match lines that end inside quotes: the first pattern for lines starting outside quotes, the second for inside.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"\A{_OPEN_QUOTE_PATTERN}\z",
    rf'\A{_QUOTED}(?:"{_UNQUOTED},{_OPEN_QUOTE_PATTERN})?\z',
)
_FIELD_PATTERN = f'(?:"{_QUOTED}"|{_UNQUOTED})'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\z"

_SPLIT_STATS_SCHEMA = "file_name string, start long, length long, lines long, records array<long>, ends_quoted array<boolean>"
_FRAGMENT_SCHEMA = "file_name string, record_number long, first_line long, text binary, fields array<binary>, is_whole boolean"

# File name, start byte offset and length of a split.
FileSplit = tuple[str, int, int]
# Whether a split starts inside quotes, and how many lines and records start before it in its file.
SplitStartState = tuple[bool, int, int]


def read_records(
    spark: SparkSession, location: str | list[str], table: Table, with_text: bool = True
) -> DataFrame:
    """Read CSV records as `file_name`, `record_number`, `first_line`, `line_text`, `is_well_formed` and table columns.

    In each file, lines are numbered from 1, and records from 1 after the header. Lines end with LF or CRLF, and
    empty lines between records are skipped. Columns are matched by name against each file's own header, so files
    may reorder, add or omit columns. Omitted columns get their default, or null. An empty field is null and `""` is
    an empty string. A record is malformed, and all its values are null, if it or its header has invalid quoting,
    or if its field count differs from the header's.
    If `with_text` is False, `line_text` is null, which halves scratch space usage.
    """
    records_df = _records(spark, location, with_text)
    data_df = lookup_join(
        records_df.filter("record_number > 0"),
        _parse_header_layouts(records_df.filter("record_number = 0"), table),
        "file_name",
    )
    is_well_formed = array_size("fields").eqNullSafe(col("width")) & isnotnull("width")

    def extract_field(name: str) -> Column:
        position = col(f"place_of_{name}")
        raw_value = when(position >= 0, get("fields", position)).otherwise(
            lit(table.defaults.get(name)).cast(TEXT)
        )
        return when(col("is_well_formed"), raw_value)

    def parse_field(name: str, data_type: str) -> Column:
        return (
            make_valid_utf8(name)
            if data_type == TEXT
            else parse_text(col(name), data_type, fractional_seconds=True)
        )

    return (
        data_df.withColumn("is_well_formed", is_well_formed)
        .withColumns({name: extract_field(name) for name in table.columns})
        .withColumns(
            {
                name: parse_field(name, data_type)
                for name, data_type in table.columns.items()
            }
        )
        .select(
            "file_name",
            "record_number",
            "first_line",
            "line_text",
            "is_well_formed",
            *table.columns,
        )
    )


def _parse_header_layouts(headers_df: DataFrame, table: Table) -> DataFrame:
    """Return each file's header field count (`width`) and the position of each column, or -1 if it is absent."""
    positions = (
        (array_position("fields", name) - 1).cast("int").alias(f"place_of_{name}")
        for name in table.columns
    )
    return materialize(
        headers_df.select("file_name", array_size("fields").alias("width"), *positions)
    )


def _records(
    spark: SparkSession, location: str | list[str], with_text: bool
) -> DataFrame:
    # Pin minPartitionNum, or Spark would split small files differently if the executor count changed between passes.
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)},
    ):
        lines_df = spark.read.text(location, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS length",
            "binary(value) AS line",
        )
        # Safe to collect: there is one row per split, like the split list Spark itself keeps to plan a scan.
        start_states = spark.sparkContext.broadcast(
            _chain(
                lines_df.mapInArrow(_compute_split_stats, _SPLIT_STATS_SCHEMA).collect()
            )
        )
        assemble_records = partial(
            _assemble_records, origins=start_states, with_text=with_text
        )
        fragments_df = materialize(
            lines_df.mapInArrow(assemble_records, _FRAGMENT_SCHEMA), compression="zstd"
        )

    fragments_df = fragments_df.withColumns(
        {"text": col("text").cast(TEXT), "fields": col("fields").cast("array<string>")}
    )
    record_text = array_join(
        sort_array(collect_list(struct("first_line", "text")))["text"], "\n"
    )
    fragments_by_record = fragments_df.filter("NOT is_whole").groupBy(
        "file_name", "record_number"
    )
    reassembled_df = (
        fragments_by_record.agg(F.min("first_line"), record_text.alias("text"))
        .withColumn(
            "text",
            expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"),
        )
        .withColumn("fields", transform(split_csv_line(col("text")), csv_text))
    )
    return (
        fragments_df.filter("is_whole")
        .drop("is_whole")
        .union(reassembled_df)
        .withColumnRenamed("text", "line_text")
    )


def _compute_split_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_name, start, length), chunks in groupby(
        _group_lines_by_split(batches), itemgetter(0)
    ):
        line_count = 0
        record_counts = [0, 0]
        in_quotes = [False, True]
        for _, lines in chunks:
            line_count += len(lines)
            transitions = _get_quote_transitions(lines)
            is_non_empty = _is_non_empty(lines)
            for start_state in (0, 1):
                states = _compute_quote_states(transitions, in_quotes[start_state])
                record_counts[start_state] += int((is_non_empty & ~states[:-1]).sum())
                in_quotes[start_state] = bool(states[-1])
        split = {"file_name": file_name, "start": start, "length": length}
        yield pa.RecordBatch.from_pylist(
            [
                {
                    **split,
                    "lines": line_count,
                    "records": record_counts,
                    "ends_quoted": in_quotes,
                }
            ]
        )


def _chain(surveys: Iterable[Row]) -> dict[FileSplit, SplitStartState]:
    start_states = {}
    for _, splits in groupby(sorted(surveys), itemgetter("file_name")):
        in_quotes = False
        line_offset = 0
        record_offset = 0
        for split in splits:
            start_states[split.file_name, split.start, split.length] = (
                in_quotes,
                line_offset,
                record_offset,
            )
            in_quotes, line_offset, record_offset = (
                split.ends_quoted[in_quotes],
                line_offset + split.lines,
                record_offset + split.records[in_quotes],
            )
    return start_states


def _assemble_records(
    batches: Iterable[pa.RecordBatch], origins: Broadcast, with_text: bool
) -> Iterator[pa.RecordBatch]:
    """Yield complete records with parsed fields, and fragments of records that cross a split or batch boundary."""
    for split, chunks in groupby(_group_lines_by_split(batches), itemgetter(0)):
        in_quotes, line_offset, record_offset = origins.value[split]
        for _, lines in chunks:
            states = _compute_quote_states(_get_quote_transitions(lines), in_quotes)
            line_indices = np.flatnonzero(_is_non_empty(lines) | states[:-1])
            is_record_start = ~states[line_indices]
            fragment_starts = np.flatnonzero(is_record_start | (line_indices == 0))
            offsets = np.append(fragment_starts, len(line_indices)).astype(np.int32)
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines.take(line_indices)), b"\n"
            )
            is_complete = (
                is_record_start[fragment_starts]
                & ~states[line_indices[offsets[1:] - 1] + 1]
            )
            complete_records = pc.if_else(
                is_complete, _strip_carriage_return(texts), None
            )
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(split[0], len(fragment_starts)),
                    "record_number": record_offset
                    + np.cumsum(is_record_start[fragment_starts])
                    - 1,
                    "first_line": line_offset + line_indices[fragment_starts] + 1,
                    "text": pc.if_else(
                        is_complete, complete_records if with_text else None, texts
                    ),
                    "fields": _fields(complete_records),
                    "is_whole": is_complete,
                }
            )
            in_quotes = states[-1]
            line_offset = line_offset + len(lines)
            record_offset = record_offset + is_record_start.sum()


def _strip_carriage_return(texts: pa.Array) -> pa.Array:
    return pc.if_else(
        pc.ends_with(texts, "\r"),
        pc.binary_replace_slice(texts, -1, sys.maxsize, ""),
        texts,
    )


def _fields(records: pa.Array) -> pa.Array:
    """Parse each record into unquoted fields, or null if its quoting is invalid. An empty unquoted field is null.

    Records are split on every comma, then the tokens of a quoted value are rejoined in the same way as its lines.
    Only a token with an odd number of quotes can open or close a value.
    """
    is_valid = pc.match_substring_regex(records, _VALID_RECORD_PATTERN).fill_null(False)
    tokens = pc.split_pattern(pc.if_else(is_valid, records, b""), ",")
    has_odd_quotes = np.asarray(pc.count_substring(tokens.values, '"')) & 1 == 1
    in_quotes = _compute_quote_states(
        [
            has_odd_quotes & np.asarray(pc.starts_with(tokens.values, '"')),
            ~has_odd_quotes,
        ],
        quoted=False,
    )
    field_offsets = np.flatnonzero(~in_quotes).astype(np.int32)
    fields = pc.binary_join(
        pa.ListArray.from_arrays(field_offsets, tokens.values), b","
    )

    is_quoted = np.asarray(pc.starts_with(fields, '"'))
    unquoted = pc.replace_substring(
        pc.binary_slice(fields.filter(is_quoted), 1, -1), '""', '"'
    )
    indices = np.arange(len(fields))
    indices[is_quoted] = len(fields) + np.arange(len(unquoted))
    values = pa.concat_arrays([fields, unquoted]).take(
        pa.array(indices, mask=np.asarray(pc.binary_length(fields)) == 0)
    )
    record_offsets = np.searchsorted(field_offsets, tokens.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(record_offsets, values, mask=pc.invert(is_valid))


def _group_lines_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, pa.Array]]:
    """Yield `(split, lines)` chunks by slicing each Arrow batch at split boundaries."""
    for batch in filter(len, batches):
        file_names, starts, lengths, lines = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(file_names[1:], file_names[:-1]),
            pc.not_equal(starts[1:], starts[:-1]),
        )
        for start_index, end_index in pairwise(
            [0, *(np.flatnonzero(is_new_split) + 1), len(batch)]
        ):
            yield tuple(
                column[start_index].as_py() for column in (file_names, starts, lengths)
            ), lines[start_index:end_index]


def _get_quote_transitions(lines: pa.Array) -> list[np.ndarray]:
    return [
        np.asarray(pc.match_substring_regex(lines, pattern))
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    ]


def _is_non_empty(lines: pa.Array) -> np.ndarray:
    return np.asarray(pc.and_(pc.not_equal(lines, b""), pc.not_equal(lines, b"\r")))


def _compute_quote_states(transitions: list[np.ndarray], quoted: bool) -> np.ndarray:
    """Return whether each line starts inside quotes, followed by the state after the last line.

    A line either preserves the state, toggles it, or resets it to a fixed value. Each state is therefore the value
    at the last reset, XORed with the parity of the toggles since then.
    """
    from_outside, from_inside = (
        np.append(quoted, ends_quoted) for ends_quoted in transitions
    )
    parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.arange(len(parity)) * (from_outside == from_inside)
    )
    return from_outside[last_reset] ^ parity[last_reset] ^ parity
