"""Per-document reports that run each operator with its production settings on a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.bpe import encode_documents
from shopsignal.llm.corpus import assign_fold, read_corpus_table
from shopsignal.llm.exact_dedup import find_copies
from shopsignal.llm.jaccard_join import find_near_copies
from shopsignal.llm.language import identify_languages, train_language_models
from shopsignal.llm.mixing import MixConfig, cycling_weights, plan_mix
from shopsignal.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from shopsignal.llm.quality import MIN_QUALITY_SCORE, score_quality
from shopsignal.llm.secret_scan import RULES, find_secrets
from shopsignal.llm.spot_signatures import search_fingerprints
from shopsignal.llm.token_counts import count_tokens
from shopsignal.llm.vocabulary import resolve_tokenizer_path

TRAINING_MIX = MixConfig(cycling_weights([5, 2, 1]), budget=1.0, max_epochs=3)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    return find_copies(read_corpus_table(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking pairs with 5-word shingle Jaccard similarity >= 80%."""
    return find_near_copies(read_corpus_table(spark, data_dir))


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids labelled high quality, excluding the 20% held out to evaluate the quality classifier."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter((F.col("quality") == 1) & (assign_fold(5) != 0))
        .select("doc_id")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores_df = score_quality(
        read_corpus_table(spark, data_dir), load_trusted_ids(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores_df.select(
        "doc_id",
        (assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained with 25% of the corpus held out."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = assign_fold(4) == 2
    predictions_df = identify_languages(
        documents, train_language_models(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth document, search the full corpus for fingerprints with at least 80% similarity."""
    documents = read_corpus_table(spark, data_dir)
    return search_fingerprints(documents.filter(F.col("doc_id") % 100 == 0), documents)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def tokenize_for_training(documents: DataFrame) -> DataFrame:
    """Return each row's token ``ids``, token count, and checksums of the ids and decoded text for verification."""
    return encode_documents(
        documents, resolve_tokenizer_path(TRAINING_TOKENIZER), also_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return tokenize_for_training(read_corpus_table(spark, data_dir)).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix (``taken``) and its ``shards``."""
    mix = plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX)
    usage_df = mix.schedule.groupBy("doc_id").agg(
        F.count("*").alias("uses"),
        F.array_join(F.sort_array(F.collect_list("shard")), ",").alias("shards"),
    )
    sampled_words = F.col("size") * F.coalesce("uses", F.lit(0))
    return mix.sizes.join(usage_df, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "shards",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the core PII types."""
    findings_df = find_personal_data(read_corpus_table(spark, data_dir))
    return findings_df.select(
        "doc_id", *_span_summary([recognizer.kind for recognizer in CORE_RECOGNIZERS])
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, with live and example counts. Each source is treated as an owner."""
    findings_df = find_secrets(
        read_corpus_table(spark, data_dir), owner="source", repository="doc_id"
    )
    return findings_df.select(
        "doc_id",
        *_span_summary([rule.kind for rule in RULES if not rule.speculative]),
        _count_spans("verdict", "live"),
        _count_spans("verdict", "example"),
    )


def _count_spans(field: str, value: str) -> Column:
    return (
        F.size(F.filter("spans", lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )


def _span_summary(base_kinds: Sequence[str]) -> list[Column]:
    """Build a count per base kind, a digest of those spans, and all spans as comma-separated ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    base_spans = F.filter("spans", lambda span: span["kind"].isin(*base_kinds))
    return [
        *(_count_spans("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
