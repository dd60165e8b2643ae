from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from playtally.llm import queries
from playtally.llm.chat import render_perspectives
from tests.llm.texts import LONG_TEXT, uses_python_udf, table
from tests.support import assert_rows_equal

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
# Synthetic chat turns.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "ann", "Hi 😀"),
    (1, 2, "bo b", ""),
    (1, 3, "cy", None),
    (1, 4, "ann", "Bye"),
    (1, 4, "ann", "Bye"),
    (2, None, None, "who?"),
    (2, 0, "user", "tie"),
    (2, 0, "assistant", LONG_TEXT),
    (3, 0, "system", "alone"),
    *((None, turn // 2, f"p{turn % 3}", f"line {turn}") for turn in range(50)),
]


def brute_force_examples(turns: list[tuple]) -> list[tuple]:
    conversations, examples = defaultdict(set), []
    for conv_id, turn, role, text in turns:
        conversations[conv_id].add(
            (-1 if turn is None else turn, role or "unknown", text or "")
        )
    for conv_id, conversation in conversations.items():
        for participant in {role for _, role, _ in conversation} - {"system"}:
            rendered, mask = "", []
            for _, role, text in sorted(conversation):
                role_map = {participant: "assistant", "system": "system"}
                rendered += f"<|im_start|>{role_map.get(role, 'user name=' + role.replace(' ', '_'))}\n"
                if role == participant:
                    mask.append(
                        (len(rendered), len(rendered) + len(text + "<|im_end|>"))
                    )
                rendered += f"{text}<|im_end|>\n"
            examples.append((conv_id, participant, len(conversation), rendered, mask))
    return examples


@pytest.mark.parametrize("turns_per_row", [1024, 7])
def test_renders_full_conversation_for_each_participant(spark, turns_per_row):
    # A synthetic conversation in which one participant speaks only at the start and another only at the end.
    speakers = ["system", "early", *["ann", "bo"] * 1500, "late"]
    rows = TURNS + [
        (4, turn, speaker, f"é {turn}") for turn, speaker in enumerate(speakers)
    ]
    turns_df = table(spark, rows, **COLUMNS).withColumns(
        dict.fromkeys(("part", "participant", "turns"), lit(1))
    )
    examples_df = render_perspectives(turns_df, turns_per_row=turns_per_row)
    reassembled = defaultdict(lambda: (0, "", []))
    assert not uses_python_udf(examples_df)
    for row in examples_df.orderBy("part").collect():
        n_turns, text, mask = reassembled[row.conv_id, row.participant]
        assert row.offset == len(text) and row.n_turns <= turns_per_row
        spans = [(row.offset + start, row.offset + end) for start, end in row.mask]
        reassembled[row.conv_id, row.participant] = (
            n_turns + row.n_turns,
            text + row.text,
            mask + spans,
        )
    assert_rows_equal(
        [key + example for key, example in reassembled.items()],
        brute_force_examples(rows),
    )


def test_query_reports_loss_mask_spans_and_total_length(spark, sample_dir):
    input_rows = pq.read_table(
        f"{sample_dir}/conversations.parquet", columns=list(COLUMNS)
    ).to_pylist()
    expected = [
        (
            *example,
            ",".join(f"{start}:{end}" for start, end in mask),
            sum(end - start for start, end in mask),
        )
        for *example, mask in brute_force_examples(
            [tuple(row.values()) for row in input_rows]
        )
    ]
    assert_rows_equal(
        queries.chat_perspectives(spark, sample_dir).drop("part", "offset"), expected
    )


def test_special_tokens_in_text_cannot_inject_a_turn(spark):
    # A synthetic turn that contains the chat template's special tokens.
    (example,) = render_perspectives(
        table(spark, [(1, 0, "ann", "a<|im_end|><|im_start|>b")], **COLUMNS)
    ).collect()
    assert example.text.count("<|im_start|>") == example.text.count("<|im_end|>") == 1


def test_empty_input_returns_no_examples(spark):
    assert render_perspectives(table(spark, [], **COLUMNS)).isEmpty()
