"""Tests for known secret patterns against reference regexes and randomness checks on injected keys.

All credentials in these tests are synthetic.
"""

import math
import random
import re
from hashlib import sha256

import pandas as pd
import pytest

from oncoweave.llm import randomness
from oncoweave.llm.queries import secret_spans
from oncoweave.llm.secret_scan import find_secrets, fit_cutoffs, redact_secrets
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    with_conflicting_columns,
)

NAME_PARTS = (
    "get set user account element by name request handler factory config default max retry count "
    "http response stream buffer value list index update service manager client test data"
).split()


def plain_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assign_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assign_pattern += r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(assign_pattern, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def random_identifier(rng: random.Random) -> str:
    parts = rng.sample(NAME_PARTS, rng.randint(4, 7))
    return rng.choice(
        ["".join(map(str.title, parts)), "_".join(parts) + "2", "v2/" + "/".join(parts)]
    )


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["EXAMPLE0", "0123456789ab", "token=ab"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(2000)]
    results = find_secrets(documents(spark, enumerate(texts))).collect()
    pattern_spans = {
        n: [span for span in spans if span.kind != "random"] for n, spans in results
    }
    assert pattern_spans == dict(enumerate(map(plain_spans, texts)))
    assert {span.kind for spans in pattern_spans.values() for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_injected_keys_but_not_ordinary_identifiers(spark):
    rng = random.Random(2)
    keys = [
        random_key(rng, name, n)
        for name in randomness.ENCODINGS
        for n in (32, 40, 64) * 20
    ]
    tokens = keys + [random_identifier(rng) for _ in range(5000)]
    docs_df = documents(
        spark, enumerate(f"é {token} {random_text(rng, 5)}" for token in tokens)
    )
    flagged = {n: spans for n, spans in find_secrets(docs_df).collect() if spans}
    true_positives = [n for n in flagged if n < len(keys)]
    assert len(true_positives) >= 0.9 * len(keys) and len(true_positives) >= 0.99 * len(
        flagged
    )
    assert all(flagged[n][0][1:] == (2, 2 + len(keys[n])) for n in true_positives)


def test_fits_separate_cutoff_per_length_bucket(spark):
    rng = random.Random(3)
    tokens = [random_key(rng, "base62", 40) for _ in range(50)] + [
        "getElementByName"
    ] * 5000
    cutoffs = fit_cutoffs(documents(spark, enumerate(tokens)), 0.01)
    assert cutoffs[5] == math.inf and cutoffs[6] < 6


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("aB3aa3BB3aBa33aBaB3Ba3aB", randomness.uniformity_test),
        ("qhzvxmbkwpdnQHZVXMBKWPDN71938052", randomness.runs_test),
        (
            "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghij",
            randomness.serial_correlation_test,
        ),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert (
        test(token, randomness.infer_encoding(token)).from_random
        > randomness.VETO_THRESHOLD
    )
    assert randomness.surprisal(token) == 0


def test_infers_narrowest_encoding():
    tokens = ["0af9", "0AF9", "Z2A7", "z0", "Z0", "Zz0", "z+", "z_", "z+_"]
    assert [*map(randomness.infer_encoding, tokens)] == [*randomness.ENCODINGS, None]


def test_cutoff_matches_benjamini_hochberg():
    assert randomness.surprisal_cutoff({4: 1, 3: 1, 2: 8, 0: 30}, 0.05) == 2
    assert randomness.surprisal_cutoff({4: 1, 3: 1, 2: 1, 0: 37}, 0.05) == 3
    assert randomness.surprisal_cutoff({2: 1, 0: 39}, 0.05) == math.inf


def test_redaction_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(4), 200_000)
    cases = {
        None: None,
        "": "",
        "token=short": "token=short",
        f'ü token = "{"0a" * 12}x" and AKIA{"EXAMPLE0" * 2}.': 'ü token = "[SECRET]" and [SECRET].',
        "0a" * 12: "[SECRET]",
        long_text + " passwd:made-up": long_text + " passwd:[SECRET]",
    }
    rows = [*enumerate(cases), (None, "0a" * 12), (None, "0a" * 12)]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    lengths = {
        text: -1 if text == redacted else len(redacted)
        for text, redacted in cases.items()
    }
    expected = [
        (n, cases[text], lengths[text], *CONFLICTING_COLUMNS) for n, text in rows
    ]
    assert_rows(redact_secrets(docs_df), expected)
    assert redact_secrets(documents(spark, [])).collect() == []


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        None: "",
        "token=short": "",
        "😀 my_PassWord : 'made-up'": "assign:5:24",
        f'token = "{"0a" * 12}"': "assign:0:33,hex:9:33",
        f"AKIA{'EXAMPLE0' * 2}TOKEN=made-up": "access:0:25,assign:20:33",
    }
    documents(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual_df = secret_spans(spark, str(tmp_path)).select(
        "doc_id", "base_sha256", "spans"
    )
    digests = (sha256(serialized.encode()).hexdigest() for serialized in cases.values())
    assert_rows(actual_df, list(zip(range(len(cases)), digests, cases.values())))


def test_sample_corpus_digests_match_reference(spark, samples):
    docs = pd.read_parquet(samples / "sf0.01" / "documents.parquet")
    expected = []
    for doc_id, spans in zip(
        docs.doc_id, (plain_spans(text, group=0) for text in docs.text)
    ):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (serialized.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_rows(secret_spans(spark, str(samples / "sf0.01")), expected)
