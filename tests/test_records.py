"""CSV files with multiline values parse to the same records regardless of input split boundaries."""

import csv
import io
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from playtally.functions.parsing import split_csv_line, csv_text
from playtally.plans.dumps import import_events_file
from playtally.sources import files, records
from playtally.sources.schema import GAME_EVENTS, LONG, TEXT, Table
from playtally.sources.scratch import write_single_text_file
from playtally.sources.tables import DataSet
from tests.support import assert_rows_equal, settings

NOTES = Table("notes", {"id": LONG, "text": TEXT, "count": LONG}, defaults={"count": 1})
# Synthetic fragments designed to mislead a parser whose split starts in the middle of a value.
SNIPPETS = [
    "\n",
    "\r\n",
    '"',
    ",",
    "\\",
    " ",
    "霧🎁",
    '\n7,"a further record"\n',
    "plain" * 20,
]


def quote_csv_field(text: str | None) -> str:
    return "" if text is None else '"{}"'.format(text.replace('"', '""'))


@examples(deadline=None, max_examples=400)
@given(st.lists(st.text('",a', max_size=6), min_size=1, max_size=8))
def test_record_boundaries_match_sequential_csv_reader(lines):
    reader = csv.reader(io.StringIO("".join(f"{line}\n" for line in [*lines, "a"])))
    end_lines = {reader.line_num for _ in reader} - {len(lines) + 1}
    states = records._compute_quote_states(
        records._get_quote_transitions(pa.array(lines, pa.binary())), quoted=False
    )
    assert {
        line_number for line_number, in_quotes in enumerate(states) if not in_quotes
    } == {0, *end_lines}


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [("1500", "10000"), ("16k", "7"), ("128m", "10000")]
)
def test_parallel_read_returns_same_rows_for_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes, batch_rows
):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n" * 5000,
        "x" * 5000,
        *("".join(rng.choices(SNIPPETS, k=6)) for _ in range(400)),
    ]
    content = '\N{ZERO WIDTH NO-BREAK SPACE}id,"text"\r\n'
    expected = []
    for record_number, text in enumerate(texts, 1):
        expected.append(
            (record_number, content.count("\n") + 1, record_number, text, 1)
        )
        content += f"{record_number},{quote_csv_field(text)}" + rng.choice(
            ["\n", "\r\n", "\n\n"]
        )
    (tmp_path / "notes.csv").write_bytes(f'{content}0,5" screen'.encode())
    expected.append((len(texts) + 1, content.count("\n") + 1, 0, '5" screen', 1))

    splits, original_chain = [], records._chain
    monkeypatch.setattr(
        records,
        "_chain",
        lambda summaries: splits.extend(summaries) or original_chain(summaries),
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    with settings(spark, split_conf):
        records_df = records.read_records(spark, str(tmp_path / "notes.csv"), NOTES)
    assert_rows_equal(
        records_df.select("record_number", "first_line", *NOTES.columns), expected
    )
    assert len(splits) >= {"1500": 25, "16k": 3, "128m": 1}[split_bytes]


def test_field_parsing_is_consistent_within_and_across_splits(spark):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('",é\n', repeat=length)
    ]
    fields = transform(split_csv_line(col("text")), csv_text)
    expected = dict(
        spark.createDataFrame(pa.table({"text": texts}))
        .select("text", fields)
        .collect()
    )
    actual = records._fields(pa.array(texts, pa.binary())).cast(pa.list_(pa.string()))
    assert dict(zip(texts, actual.to_pylist())) == expected


def test_fields_are_parsed_once_and_materialized(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'id,text\r\n1,"a,""\nb"\r\n\n')
    records_df = records.read_records(spark, str(tmp_path / "notes.csv"), NOTES)
    materialized_df = (
        spark.read.schema("fields array<binary>")
        .parquet(*records_df.inputFiles())
        .dropna()
    )
    assert sorted(row.fields for row in materialized_df.collect()) == [
        [b"1", b'a,"\nb'],
        [b"id", b"text"],
    ]


@pytest.mark.parametrize("count", [0, 500])
def test_write_single_text_file_preserves_order_across_partitions(spark, count):
    location = write_single_text_file(
        spark.range(0, count, 1, 12).selectExpr("string(id)"), "ids.csv", "id"
    )
    assert files.read_text_file(spark, location) == "".join(
        f"{line}\n" for line in ["id", *range(count)]
    )


def test_records_are_numbered_per_file_and_malformed_files_raise(spark, tmp_path):
    csv_dir = tmp_path / "notes.csv"
    store = DataSet(spark, str(tmp_path))
    csv_dir.mkdir()
    for name, content in {
        "a": 'id,text\n1,"a\nb"\n',
        "b": "id,text\n2,c\n",
        "c": "id,text\n",
        "d": "",
    }.items():
        (csv_dir / name).write_text(content)
    assert_rows_equal(
        records.read_records(spark, str(csv_dir), NOTES).select("record_number", "id"),
        [(1, 1), (1, 2)],
    )
    (csv_dir / "e").write_text('id,text\n3,d\n4,"never closed\n')
    with pytest.raises(Exception, match="Malformed CSV record in .*/e on line 3"):
        store.read(NOTES).count()
    (csv_dir / "e").write_text('id,"text"s\n3,d\n')
    with pytest.raises(Exception, match="Malformed CSV record in .*/e on line 2"):
        store.read(NOTES).count()


@pytest.mark.parametrize(
    ("text", "threshold"), [("one line", "10m"), ("two\nlines", "-1")]
)
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, text, threshold):
    (tmp_path / "notes.csv").mkdir()
    contents = {
        "usual": f"id,text,count\n1,{quote_csv_field(text)},10\n2,b,\n",
        "reordered": 'count,"id",text\n30,3,c\n',
        "narrower": "\nid\n4\n",
        "wider": f"id{',retired' * 3000},text\n5{',x' * 3000},e\n",
        "empty": "",
    }
    for name, content in contents.items():
        (tmp_path / "notes.csv" / name).write_text(content)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        expected = [
            (1, text, 10),
            (2, "b", None),
            (3, "c", 30),
            (4, None, 1),
            (5, "e", 1),
        ]
        assert_rows_equal(DataSet(spark, str(tmp_path)).read(NOTES), expected)


def test_events_import_overwrites_previous_import_and_quarantines_rejected_records(
    spark, tmp_path
):
    file = tmp_path / "events[1].csv"
    out = tmp_path / "out"
    header = "event_id,player_id,event_time_utc,event_type\n"
    with pytest.raises(FileNotFoundError):
        import_events_file(spark, str(file), str(out))
    file.write_text(f"{header}9,1,2025-02-02T00:00:00Z,x\n")
    import_events_file(spark, str(file), str(out))
    # Synthetic records: one valid, one missing player_id, and one with an extra field.
    file.write_text(
        f'{header}1,1,2025-03-09T02:30:00Z,"a\nb"\n2,,2025-01-01T00:00:00Z,""\n3,1,,x,y\n'
    )
    status_df = import_events_file(spark, str(file), str(out)).select(
        "record_number", "first_line", "status", "event_id"
    )
    assert_rows_equal(
        status_df,
        [(1, 2, "ok", 1), (2, 4, "missing_required", 2), (3, 5, "malformed", None)],
    )

    assert_rows_equal(
        DataSet(spark, str(out)).read(GAME_EVENTS).select("event_id", "event_type"),
        [(1, "a\nb")],
    )
    assert [path.name for path in out.glob("game_events.parquet/utc_date=*")] == [
        "utc_date=2025-03-09"
    ]
    rejected_df = spark.read.parquet(f"{out}/quarantine/game_events_records.parquet")
    assert rejected_df.filter("file_name NOT LIKE '%events%.csv'").isEmpty()
    assert_rows_equal(
        rejected_df.select("first_line", "status"),
        [(4, "missing_required"), (5, "malformed")],
    )
