"""All credentials in these tests are fake and grant no access."""

import random
import re

from pyspark.sql import functions as F

from shopsignal.llm.queries import secrets_report
from shopsignal.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import read_column_by_id, join_random_parts, sha256, write_texts
from tests.support import make_df, numbered, collect_sorted_rows

# For each kind of secret: its regex, the capture group holding the secret, and that group's minimum length.
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def assert_matches_reference_scan(spark, corpus_dir: str) -> list[tuple]:
    report = collect_sorted_rows(
        secrets_report(spark, corpus_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    for (doc_id, text), (*summary, all_spans) in zip(
        read_column_by_id(corpus_dir, "text").items(), report, strict=True
    ):
        matches = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected_spans = [span for *_, span in sorted(matches)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert summary == [doc_id, *counts, sha256(",".join(expected_spans))], repr(
            text
        )
        assert [
            span
            for span in all_spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == expected_spans
    return report


def make_code_df(spark, rows):
    return make_df(
        spark,
        numbered(rows),
        "doc_id bigint, author string, project string, text string",
    )


def collect_verdicts(documents_df) -> list[tuple]:
    spans_df = find_secrets(documents_df, "author", "project").select(
        "doc_id", F.inline("spans")
    )
    return collect_sorted_rows(
        spans_df, "doc_id", "kind", "owners", "repositories", "verdict"
    )


def test_spans_match_reference_scan(spark, any_corpus):
    assert_matches_reference_scan(spark, any_corpus)


def test_near_misses_and_overlapping_spans_match_reference_scan(spark, tmp_path):
    keywords = ["PassWord", "token=", "api_key: ", "apikey", "ſecret=", "toKen="]
    parts = [
        *"=: '\"😀\nxZ9",
        *keywords,
        "AKIA",
        "AKIA" + "B" * 15,
        "0123456789",
        "abcdef0123456789abcdef0",
    ]
    rng = random.Random(0)
    report = assert_matches_reference_scan(
        spark,
        write_texts(tmp_path, [join_random_parts(rng, parts, 30) for _ in range(2000)]),
    )
    assert all(
        sum(row[column_index] for row in report) > 200 for column_index in range(1, 4)
    )


def test_classifies_secrets_by_owner_count(spark):
    rows = [
        *((owner, "site", "token = q7Rv2Lm9Xc4T") for owner in ("one", "two", None)),
        *(
            ("one", project, f"{keyword}: h3Kd8Wz1Pn6B")
            for project, keyword in (("site", "secret"), (None, "PASSWORD"))
        ),
        *((owner, "site", "token = m5Yt0Gs4Jb7N") for owner in ("one", "two")),
        ("one", "site", "password = changeme42"),
    ]
    assert [row[2:] for row in collect_verdicts(make_code_df(spark, rows))] == [
        *[(3, 3, "example")] * 3,
        *[(1, 2, "live")] * 2,
        *[(2, 2, "unclear")] * 2,
        (1, 1, "unclear"),
    ]


def test_reports_opaque_candidates_only_with_single_owner(spark):
    unique_secret = "Zq8Lw3Rt6Yv1Mx5Nk9Hs2Jg7Pu4WzQoIy"
    shared_secret = "Uy7Tr2Wq9Zx4Mn6Lk1Jh8Gs3Vp5RoQiXw"
    rows = [
        ("one", "a", unique_secret),
        ("one", "a", shared_secret),
        ("two", "b", shared_secret),
        ("two", "b", "db://app:r4Vx8Kq2Zm@host"),
    ]
    assert collect_verdicts(make_code_df(spark, rows)) == [
        (1, "opaque", 1, 1, "live"),
        (4, "url_password", 1, 1, "live"),
    ]


def test_counts_are_exact_for_high_frequency_secret(spark):
    rows = [
        (
            f"owner {n % 50}",
            f"project {n}",
            "token=q7Rv2Lm9Xc4T " * 2 if n % 3 == 0 else "",
        )
        for n in range(3000)
    ]
    verdicts = collect_verdicts(make_code_df(spark, rows))
    assert len(verdicts) == 2000 and {row[1:] for row in verdicts} == {
        ("assign", 50, 1000, "example")
    }


def test_redaction_skips_example_secrets(spark):
    rows = [(owner, "a", "token=q7Rv2Lm9Xc4T") for owner in "xyz"] + [("x", "a", None)]
    documents_df = make_code_df(
        spark,
        [*rows, ("x", "a", "é token=0123456789abcdef0fedcba98 and token=q7Rv2Lm9Xc4T")],
    )
    redacted_df = redact_secrets(
        documents_df, find_secrets(documents_df, "author", "project")
    )
    assert collect_sorted_rows(redacted_df) == numbered(
        [*rows, ("x", "a", "é <ASSIGN> and token=q7Rv2Lm9Xc4T")]
    )
