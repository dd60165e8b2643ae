import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from playtally.llm import merkle
from playtally.llm.merkle import Manifest, build_manifest
from tests.llm.texts import EDGE_CASE_ROWS, uses_python_udf, table
from tests.support import assert_rows_equal

COLUMNS = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
    "text": pa.string(),
}


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Build a Merkle tree level by level and return its root and the inclusion proof of each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            group_start = node_index - node_index % fan_out
            proof.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + fan_out]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_source[row[1]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        build_reference_tree(list(map(leaf_of, rows_by_source[source])), fan_out)
        for source in sources
    ]
    root, source_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (row[0], source, leaf_of(row), subroot, root, proof + source_proof)
        for source, (subroot, proofs), source_proof in zip(
            sources, trees, source_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]


def make_corpus_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("tree", "key", "digest", "rank", "root", "odd.name"), lit("theirs")
    )
    return table(spark, rows, **COLUMNS).repartition(3).withColumns(conflicting_columns)


def make_rows_by_source_size(sizes: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    doc_ids = random.Random(0).sample(range(-5000, 5000), len(sources))
    return [
        (doc_id, source, "en", doc_id % 7 or None, f"é {doc_id}")
        for doc_id, source in zip(doc_ids, sources)
    ]


def collect_proofs(manifest: Manifest) -> list[tuple]:
    return [
        (*row[:-1], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]


def test_proofs_match_reference_tree(spark):
    rows = make_rows_by_source_size(
        {"hot": 4097, None: 257, "": 256, "é": 17, "😀": 16, "￮": 2, "Z": 1}
    )
    rows += [(doc_id, "odd", None, 0, text) for doc_id, text in EDGE_CASE_ROWS] + [
        (9004, "odd", "de", 0, "a rival")
    ]
    manifest = build_manifest(make_corpus_df(spark, rows))
    expected = build_reference_manifest(rows)
    assert not uses_python_udf(manifest.proofs())
    assert_rows_equal(collect_proofs(manifest), expected)
    assert manifest.root() == expected[0][4]


def test_multi_stage_build_handles_incomplete_source_and_top_level_trees(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(merkle, "FAN_OUT", 3)
    rows = make_rows_by_source_size({f"source {size}": size for size in range(1, 90)})
    assert_rows_equal(
        collect_proofs(build_manifest(make_corpus_df(spark, rows), block_levels=1)),
        build_reference_manifest(rows, 3),
    )


def test_audit_with_saved_manifest_detects_modified_and_missing_rows(spark, tmp_path):
    rows = [(doc_id, "ab"[doc_id % 2], "en", 1, "x") for doc_id in range(40)]
    rows += [(7, "b", "de", 1, "a rival"), (None, "a", "en", 0, "")]
    build_manifest(make_corpus_df(spark, rows)).blocks.write.parquet(
        str(tmp_path / "manifest")
    )
    modified_row = (0, "a", "en", 1, None)
    tampered_df = make_corpus_df(
        spark, [modified_row, *rows[2:], rows[5], (99, "a", "en", 1, "unlisted")]
    )
    audit_rows = (
        Manifest(spark.read.parquet(str(tmp_path / "manifest")))
        .audit(tampered_df)
        .collect()
    )

    computed_root = leaf_of(modified_row)
    for left, right in next(
        row[-1] for row in build_reference_manifest(rows) if row[0] == 0
    ):
        computed_root = sha256_hex(left, computed_root, right)
    assert len(audit_rows) == len(rows)
    assert {row.doc_id: row.folded_root for row in audit_rows if not row.verified} == {
        0: computed_root,
        1: None,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    manifest = build_manifest(make_corpus_df(spark, rows))
    assert manifest.root() == (leaf_of(rows[0]) if rows else None)
    assert_rows_equal(
        manifest.audit(make_corpus_df(spark, rows)).select("proof", "verified"),
        [([], True)] * len(rows),
    )


def test_changes_since_returns_only_changed_rows(spark):
    rows = make_rows_by_source_size({"same": 40, "edited": 40, None: 20})
    updated = rows[45]
    duplicated = rows[50]
    deleted = rows[70]
    new_rows = [row for row in rows if row not in (updated, deleted)]
    new_rows += [(*updated[:4], None), duplicated, (None, "new", None, None, "")]
    before, after = (
        build_manifest(make_corpus_df(spark, snapshot)) for snapshot in (rows, new_rows)
    )
    expected = [
        (*updated[:2], 1, 1),
        (*duplicated[:2], 1, 0),
        (*deleted[:2], 0, 1),
        (None, "new", 1, 0),
    ]
    assert_rows_equal(after.changes_since(before), expected)
    assert after.changes_since(after).isEmpty()
    assert before.changes_since(Manifest(before.blocks.limit(0))).count() == len(rows)
    with pytest.raises(ValueError, match="different fields"):
        after.changes_since(Manifest(before.blocks, ("text",)))
