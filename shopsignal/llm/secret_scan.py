"""Secret scanning: detect credentials and classify them as live or example by how widely they occur in the corpus.

A tutorial key appears under many owners, whereas a leaked key appears under one, in any number of repositories.
Only hashes of candidate secrets are stored and shuffled. The scan uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import deduplicate_by_id, sanitize_text
from shopsignal.llm.expressions import let, find_match_spans, mask_spans
from shopsignal.llm.joins import salted_lookup
from shopsignal.storage import store

MIN_SECRET_ENTROPY_BITS = 2.8
# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)


def _entropy(value: Column) -> Column:
    """Compute Shannon entropy in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(value, character)) / F.length(value)
        return acc - probability * F.log2(probability)

    return F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )


def _is_likely_real_secret(secret: Column) -> Column:
    has_digit_and_letter = secret.rlike("[0-9]") & secret.rlike("[A-Za-z]")
    return (
        has_digit_and_letter
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
        & (_entropy(secret) >= MIN_SECRET_ENTROPY_BITS)
    )


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one secret type. The span covers the full match; ``secret_group`` captures the secret.

    Matches of a ``speculative`` rule are reported only if they are classified as live.
    """

    kind: str
    pattern: str
    min_length: int = 1
    secret_group: int = 0
    speculative: bool = False

    def candidates(self, text: Column, rank: int) -> Column:
        def extract_secret(match: Column) -> Column:
            value = match["value"]
            return (
                F.regexp_extract(value, self.pattern, self.secret_group)
                if self.secret_group
                else value
            )

        def build_candidate(match: Column, secret: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(self.kind).alias("kind"),
                F.lit(self.speculative).alias("speculative"),
                F.sha2(secret, 256).alias("secret_sha256"),
                _is_likely_real_secret(secret).alias("looks_live"),
            )

        matches = find_match_spans(text, self.pattern)
        valid_matches = F.filter(
            matches, lambda match: F.length(extract_secret(match)) >= self.min_length
        )
        return F.transform(
            valid_matches,
            lambda match: let(
                extract_secret(match), lambda secret: build_candidate(match, secret)
            ),
        )


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)""",
        min_length=6,
        secret_group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}+"),
    SecretRule("hex", "[0-9a-f]{24,}+"),
    SecretRule(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)@",
        min_length=6,
        secret_group=1,
        speculative=True,
    ),
    # A long mixed-case run of base64 or URL-safe characters, the format of most API tokens.
    SecretRule(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{32})(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])(?=(?:[A-Za-z_+-]*+[0-9]){3})[\w+-]++",
        speculative=True,
    ),
)


def aggregate_secret_usage(candidates_df: DataFrame) -> DataFrame:
    """Count ``occurrences``, distinct ``repositories`` and distinct ``owners`` per ``secret_sha256``.

    Each level uses map-side partial aggregation, so a very common secret does not overload a single task.
    """
    occurrences = F.sum("occurrences").alias("occurrences")
    return (
        candidates_df.groupBy("secret_sha256", "owner", "repository")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("secret_sha256", "owner")
        .agg(occurrences, F.count("*").alias("repositories"))
        .groupBy("secret_sha256")
        .agg(
            occurrences,
            F.sum("repositories").alias("repositories"),
            F.count("*").alias("owners"),
        )
    )


def find_secrets(
    documents: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 10,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Detect secrets and return ``doc_id`` and ``spans``, with spans ordered by start, then by rule.

    ``owner`` and ``repository`` are column names. Each span has ``kind``, ``start``, exclusive ``end`` (in code
    points), ``secret_sha256``, counts of the ``owners`` and ``repositories`` with that secret, and a ``verdict``:

    - ``example``: has at least ``example_owners`` owners, or has multiple owners and appears in at least
      ``example_repositories`` repositories;
    - ``live``: has a single owner, looks random and is not a placeholder;
    - ``unclear``: anything else.

    Null counts as a distinct owner or repository. Null or empty text yields no spans. Rows with a null id are
    dropped, and the rest are deduplicated by id (see ``deduplicate_by_id``).
    """
    sanitized_df = deduplicate_by_id(
        documents.select(
            "doc_id",
            "text",
            F.col(owner).alias("owner"),
            F.col(repository).alias("repository"),
        )
    ).withColumn("text", sanitize_text())
    candidate_spans = F.concat(
        *(rule.candidates(F.col("text"), rank) for rank, rule in enumerate(rules))
    )
    scanned_df = store(
        sanitized_df.select(
            "doc_id", "owner", "repository", candidate_spans.alias("found")
        )
    )
    candidates_df = scanned_df.select(
        "doc_id", "owner", "repository", F.inline("found")
    )

    num_owners = F.col("owners")
    is_example = (num_owners >= example_owners) | (num_owners > 1) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when((num_owners == 1) & F.col("looks_live"), "live")
        .otherwise("unclear")
    )
    span = F.struct(
        "kind", "start", "end", "secret_sha256", "owners", "repositories", "verdict"
    ).alias("span")
    findings_df = (
        salted_lookup(
            candidates_df,
            store(aggregate_secret_usage(candidates_df)),
            "secret_sha256",
            "occurrences",
        )
        .withColumn("verdict", verdict)
        .filter(~F.col("speculative") | (F.col("verdict") == "live"))
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "rank", span)))["span"].alias(
                "spans"
            )
        )
    )
    return scanned_df.join(findings_df, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(documents: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Replace each secret not classified as an example with a placeholder such as ``<ACCESS>``.

    ``findings_df`` is the output of ``find_secrets``. The result has one row per id (see ``deduplicate_by_id``).
    Texts with nothing to redact, including null texts, are left unchanged.
    """
    documents = deduplicate_by_id(documents)
    spans_to_redact = F.filter(
        "spans", lambda span: span["verdict"] != "example"
    ).alias("spans")
    redactions_df = findings_df.select("doc_id", spans_to_redact).filter(
        F.size("spans") > 0
    )
    joined_df = documents.select("doc_id", F.struct("*").alias("row")).join(
        redactions_df, "doc_id", "left"
    )
    redacted = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        mask_spans(sanitize_text("row.text"), F.col("spans"))
    )
    return joined_df.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")
