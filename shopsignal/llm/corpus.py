"""Corpus table schemas and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.joins import broadcast_if_small
from shopsignal.storage import store

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}
# Body of a regex character class: space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = r"\x20\x09-\x0D"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold in ``[0, num_folds)`` for training and evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose results refer to other documents.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is kept, with ties
    broken by a hash of the row. If the ids are already unique, the check reads only the id column.
    """
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs_with_id.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs_with_id
    duplicate_ids = broadcast_if_small(store(duplicate_ids))
    precedence = F.struct(sanitize_text(), F.xxhash64(F.to_json(F.struct("*"))))
    deduplicated = (
        docs_with_id.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), precedence).alias("row"))
    )
    return _anti_join_ids(docs_with_id, duplicate_ids).unionByName(
        deduplicated.select("row.*")
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``."""
    return _anti_join_ids(
        documents, broadcast_if_small(store(excluded.select("doc_id")))
    )


def _anti_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join on an explicit condition, since joining by column name would move ``doc_id`` to the front."""
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")
