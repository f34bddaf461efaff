"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mix and encode.

Every stage takes the session, the previous stage's output, and the directory of the corpus tables. All but the last
preserve their input columns. The first four drop rows with a null id and deduplicate by id. Null text is treated as
empty, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shopsignal.llm.corpus import read_corpus_table
from shopsignal.llm.exact_dedup import drop_copies
from shopsignal.llm.jaccard_join import drop_near_copies
from shopsignal.llm.mixing import plan_mix
from shopsignal.llm.quality import drop_low_quality
from shopsignal.llm.queries import TRAINING_MIX, tokenize_for_training, load_trusted_ids
from shopsignal.storage import Scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the trusted labels, including those with no words."""
    return drop_low_quality(docs, load_trusted_ids(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group. Texts with no words are always kept."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights and shuffle. Emits one row per sampled copy and drops texts with no words."""
    return plan_mix(docs, TRAINING_MIX).rows()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and add digests of the token ids and the decoded text."""
    return tokenize_for_training(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output in shared storage and releasing the previous one."""
    docs = read_corpus_table(spark, sf_dir)
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(keep=1)
    return docs
