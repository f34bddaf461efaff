"""All addresses and numbers in these tests are synthetic or are published examples from the relevant standards."""

import random
import re

import pytest

from shopsignal.llm.personal_data import find_personal_data, redact_personal_data
from shopsignal.llm.queries import personal_data_report
from tests.llm.support import (
    read_column_by_id,
    make_corpus_df,
    join_random_parts,
    sha256,
    write_texts,
)
from tests.support import collect_sorted_rows

CARD = "4111 1111 1111 1111"


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    checksum = sum(
        sum(divmod(digit * (n % 2 + 1), 10))
        for n, digit in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_matches_reference_scan(spark, corpus_dir: str) -> list[tuple]:
    report = collect_sorted_rows(personal_data_report(spark, corpus_dir))
    for (doc_id, text), (*summary, all_spans) in zip(
        read_column_by_id(corpus_dir, "text").items(), report, strict=True
    ):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        expected_spans = ",".join(span for spans in spans_by_kind for span in spans)
        assert summary == [
            doc_id,
            *map(len, spans_by_kind),
            sha256(expected_spans),
        ], repr(text)
        assert all_spans.startswith(expected_spans)
    return report


def test_spans_match_reference_scan(spark, any_corpus):
    assert_matches_reference_scan(spark, any_corpus)


def test_near_misses_and_adjacent_spans_match_reference_scan(spark, tmp_path):
    parts = [
        *"aZ_%@@..--++  ()019😀é\n",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256.",
        "0007.",
        "+49 30 1234",
        CARD,
        "0" * 8,
    ]
    rng = random.Random(0)
    report = assert_matches_reference_scan(
        spark,
        write_texts(tmp_path, [join_random_parts(rng, parts, 40) for _ in range(3000)]),
    )
    assert all(
        sum(row[column_index] for row in report) > 200 for column_index in range(1, 5)
    )


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        f"see {CARD}": [("card", 0.8)],
        f"Visa: {CARD}": [("card", 1.0)],
        f"{CARD} is the serial": [("card", 0.6)],
        f"visa{' ' * 50}{CARD}": [("card", 0.8)],
        "card 4111 1111 1111 1112": [],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.6)],
        "IBAN DE89370400440532013000.": [("iban", 0.9)],
        "IBAN DE88370400440532013000.": [],
        "amex 378282246310005": [("short_card", 0.7)],
        "378282246310005": [],
        "SSN 123-45-6789": [("ssn", 0.7)],
        "SSN 666-45-6789": [],
        "call (202) 555-0100": [("local_phone", 0.6)],
        "part 202-555-0100": [],
        "version 10.2.3.4": [("ip", 0.5)],
    }
    detections = sorted(find_personal_data(make_corpus_df(spark, cases)).collect())
    assert (
        dict(
            zip(
                cases,
                (
                    [(span.kind, span.score) for span in spans]
                    for _, spans in detections
                ),
            )
        )
        == cases
    )


@pytest.mark.parametrize(
    "run, spans",
    [("1", 0), ("a", 0), ("1.", 50_000), ("a.", 0), ("1 ", 0), ("é a@b.c", 200_000)],
)
def test_long_repetitions_do_not_overflow_stack_or_hide_later_matches(
    spark, run, spans
):
    text = f"{run * 200_000} ; last@example.org"
    summary_df = find_personal_data(make_corpus_df(spark, [text])).selectExpr(
        "size(spans)", "array_max(spans.end)"
    )
    assert collect_sorted_rows(summary_df) == [(spans + 1, len(text))]


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        None: "",
        "nothing here": "nothing here",
        f"😀 a@b.example, {CARD}; 10.0.0.1": "😀 <EMAIL>, <CARD>; <IP>",
        "root@10.0.0.1 and 10.0.0.2@c.example!": "<EMAIL> and <EMAIL>!",
    }
    assert [
        text
        for _, text in collect_sorted_rows(
            redact_personal_data(make_corpus_df(spark, cases))
        )
    ] == list(cases.values())


def test_redaction_preserves_text_between_spans_in_long_document(spark):
    rng = random.Random(0)
    gaps = [
        "".join(rng.choices("é😀商\n ", k=rng.choice((1, 2, 7, 511, 512, 1300))))
        for _ in range(5000)
    ]
    # The email address is synthetic.
    text = "someone@example.org".join(gaps)
    assert collect_sorted_rows(redact_personal_data(make_corpus_df(spark, [text]))) == [
        (1, "<EMAIL>".join(gaps))
    ]
