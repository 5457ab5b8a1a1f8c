"""Tests for line deduplication against a dictionary-based reference implementation."""

import random
from collections import defaultdict

import pytest

from oncoweave.llm.line_dedup import (
    LineDedupRule,
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from oncoweave.llm.queries import line_dedup_digests
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_statement,
    assert_no_python_udfs,
    documents,
    physical_plan,
    random_text,
    with_conflicting_columns,
)

FOOTER = "This footer has just forty code points é"


def reference_line_dedup(
    rows: list[tuple[int, str]], rule: LineDedupRule
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    def should_keep(doc_id: int, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        is_duplicate = (
            len(normalize(line)) >= rule.min_chars
            and len(doc_ids) >= rule.min_documents
        )
        return not is_duplicate or doc_id == (max if rule.keep_largest_id else min)(
            doc_ids
        )

    doc_ids_by_line, results = defaultdict(set), []
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = text.split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return results


@pytest.mark.parametrize(
    "rule", [LineDedupRule(), LineDedupRule(1, 2, keep_largest_id=False)]
)
def test_matches_reference_on_skewed_line_frequencies(spark, rule):
    rng = random.Random(1)
    hot_lines = [
        FOOTER,
        f"\t{FOOTER.replace('This', 'THIS')}\v\r",
        FOOTER.upper(),
        FOOTER[1:],
        "",
        "\xa0" + FOOTER,
    ]
    line_pool = hot_lines * 200 + [random_text(rng, 10) for _ in range(2500)]
    sizes = [1, 2, 63, 64, 65, 128, 200] * 30
    rows = [
        (n - 50, "\n".join(rng.choices(line_pool, k=size)))
        for n, size in enumerate(sizes)
    ]
    docs_df = documents(spark, rows)
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, rule))
    assert_rows(
        deduped_df.selectExpr("doc.doc_id", "* EXCEPT (doc)"),
        reference_line_dedup(rows, rule),
    )


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [(n, FOOTER) for n in range(1, 5)] + [(0, "x\n" * 100_001 + FOOTER)]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows))
    expected = {
        0: {100_001 // 64: ~(1 << 100_001 % 64)},
        1: {0: ~1},
        2: {0: ~1},
        3: {0: ~1},
    }
    assert dict(bitmaps_df.select("doc_id", "keep").collect()) == expected


def test_handles_edge_case_rows(spark):
    other_line = FOOTER[::-1]
    unchanged = [
        (6, None),
        (7, ""),
        (None, FOOTER),
        (5, f"{FOOTER}\n{FOOTER}"),
        *[(8, other_line)] * 5,
        (9, other_line),
    ]
    changed = [
        (1, FOOTER, ""),
        (1, FOOTER, ""),
        (2, f"a\n{FOOTER}", "a"),
        (2, f"{FOOTER}\nb", "b"),
    ]
    changed += [(3, f"{FOOTER}\n", ""), (4, f"\n{FOOTER}\n", "\n")]
    docs_df = documents(spark, unchanged + [row[:2] for row in changed]).selectExpr(
        "*", "-1L AS n_chars"
    )
    expected = [(*row, -1) for row in unchanged] + [
        (n, text, len(text)) for n, _, text in changed
    ]
    deduped_df = drop_duplicate_lines(with_conflicting_columns(docs_df))
    assert_rows(deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, samples):
    digests_df = line_dedup_digests(spark, str(samples / "sf0.01"))
    assert_no_python_udfs(digests_df)
    plan = physical_plan(digests_df)
    assert (
        "rangepartitioning(hash_high" in plan
        and "hashpartitioning(hash_high" not in plan
    )
    assert_matches_statement(digests_df, samples / "sf0.01", "line_dedup_digests")
