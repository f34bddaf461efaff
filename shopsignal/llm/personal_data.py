"""PII detection: regexes find candidate spans, validators confirm them, and context keywords adjust their scores.

Detection is a single projection of built-in Spark functions. Patterns are possessive and match only from the start
of a run, which keeps time linear and stack depth constant on pathological input such as a million digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import sanitize_text
from shopsignal.llm.expressions import let, find_match_spans, mask_spans

# Score adjustments, in points out of 100, applied when a context keyword appears near a span.
CONTEXT_BOOST = 30
CONTEXT_PENALTY = 20


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Validate a Luhn checksum: with every second digit from the right doubled, the digit sum must be 0 mod 10."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN: with the first four characters moved to the end and A-Z as 10-35, it must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(iban, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    def is_valid(value: Column) -> Column:
        return F.when(
            F.length(_extract_digits(value)).between(min_digits, max_digits),
            passes_luhn(_extract_digits(value)),
        ).otherwise(False)

    return is_valid


def _has_valid_octets(address: Column) -> Column:
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    return (
        context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b").cast("int")
        if keywords
        else F.lit(0)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detector for one PII type. ``clue`` is a cheap prefilter regex; texts that do not match it are skipped."""

    kind: str
    pattern: str
    clue: str
    points: int
    is_valid: Callable[[Column], Column] = F.isnotnull
    supporting_words: Sequence[str] = ()
    doubting_words: Sequence[str] = ()

    def spans(self, text: Column) -> Column:
        def score_match(match: Column) -> Column:
            points = (
                self.points
                + CONTEXT_BOOST
                * _contains_keyword(match["context"], self.supporting_words)
                - CONTEXT_PENALTY
                * _contains_keyword(match["context"], self.doubting_words)
            )
            return F.struct(
                F.lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                (F.least(points, F.lit(100)) / 100).alias("score"),
            )

        valid_matches = F.filter(
            find_match_spans(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return F.when(
            text.rlike(self.clue), F.transform(valid_matches, score_match)
        ).otherwise(F.array())


# Context keywords (English, German, French, Spanish) that indicate a card, a phone number or a non-PII identifier.
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_CATALOGUE_WORDS = ("order", "invoice", "serial", "isbn", "sku", "tracking")

# These score at least 0.5 in any context.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        points=85,
        supporting_words=("email", "mail", "contact", "kontakt", "courriel", "correo"),
        doubting_words=("ssh", "scp", "git"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"\.[0-9]",
        points=70,
        is_valid=_has_valid_octets,
        supporting_words=("ip", "address", "host", "client", "adresse", "dirección"),
        doubting_words=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        clue="[0-9]",
        points=80,
        is_valid=_make_card_validator(16, 19),
        supporting_words=_CARD_WORDS,
        doubting_words=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        clue=r"\+",
        points=70,
        is_valid=lambda value: F.length(_extract_digits(value)).between(8, 15),
        supporting_words=_PHONE_WORDS,
        doubting_words=_CATALOGUE_WORDS,
    ),
)
# Only the IBAN checksum is sufficient on its own; the other recognizers need a supporting keyword to reach 0.5.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        clue="[A-Z][0-9]",
        points=60,
        is_valid=lambda value: (F.length(F.replace(value, F.lit(" "))) >= 15)
        & passes_mod_97(value),
        supporting_words=("iban", "account", "bank", "konto", "compte", "cuenta"),
        doubting_words=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        clue="[0-9]",
        points=40,
        is_valid=_make_card_validator(13, 15),
        supporting_words=_CARD_WORDS,
        doubting_words=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="-[0-9]",
        points=40,
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        supporting_words=("ssn", "social security", "taxpayer"),
        doubting_words=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+(-])(?<![0-9][\x20.])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        clue="[0-9][0-9]",
        points=30,
        supporting_words=_PHONE_WORDS,
        doubting_words=_CATALOGUE_WORDS,
    ),
)
RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _find_pii_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    spans = F.concat(*(recognizer.spans(text) for recognizer in recognizers))
    return F.filter(spans, lambda span: span["score"] >= min_score)


def find_personal_data(
    documents: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Detect PII and return ``doc_id`` and ``spans`` for every row, including rows with null or duplicate ids.

    Each span has ``kind``, ``start``, exclusive ``end`` (in code points) and ``score``. Spans are ordered by
    recognizer, then by start, and spans of different kinds may overlap. Null or empty text yields no spans.
    """
    sanitized_df = documents.select("doc_id", sanitize_text().alias("text"))
    return sanitized_df.select(
        "doc_id", _find_pii_spans(F.col("text"), min_score, recognizers).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``. Null text becomes an empty string."""
    redacted = let(
        sanitize_text(),
        lambda text: mask_spans(text, _find_pii_spans(text, min_score, recognizers)),
    )
    return documents.withColumn("text", redacted)
