"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    group_by_size,
    map_texts,
    cache_per_worker,
    split_batches,
    segment_sums,
)
from shopsignal.llm.context_tree import (
    MAX_ORDER,
    ContextTree,
    extract_longest_grams,
    gram_suffix,
)
from shopsignal.llm.corpus import sanitize_text
from shopsignal.llm.frequent import select_most_frequent
from shopsignal.storage import Scratch

UNDETERMINED = "und"
_MAX_COUNTS_IN_MEMORY = 2**19


@dataclass(frozen=True)
class LanguageModels:
    """Per-language grams, with up to ``order`` bytes of context, and their counts."""

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]


def count_grams(labelled: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` per ``lang`` and ``gram``. Tasks count the longest grams; shorter ones derive from those."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            grams, counts = pc.value_counts(
                extract_longest_grams(texts, order)[0]
            ).flatten()
            yield pa.table(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams,
                    "count": counts,
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            table for batch in split_batches(batches) for table in count_batch(batch)
        )
        for buffered in map(
            pa.concat_tables, group_by_size(tables, _MAX_COUNTS_IN_MEMORY)
        ):
            yield from buffered.group_by(["lang", "gram"], use_threads=False).aggregate(
                [("count", "sum")]
            ).to_batches()

    texts = labelled.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    longest_grams = texts.mapInArrow(
        count_partition, "lang string, gram bigint, count_sum bigint"
    )
    suffixes = F.array(
        *(gram_suffix(F.col("gram"), length) for length in range(1, order + 2))
    )
    return (
        longest_grams.groupBy("lang", "gram")
        .agg(F.sum("count_sum").alias("count"))
        .withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def train_language_models(
    labelled: DataFrame, order: int = 3, max_grams: int = 2**20
) -> LanguageModels:
    """Train a context tree for each ``lang`` on all its texts. Rows without a language or text are ignored.

    The models are broadcast, so their total size is capped at ``max_grams``, split equally between languages. A tree
    over its limit is pruned of its rarest grams, and encodes those bytes by escaping to a shorter context.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"a context has 0 to {MAX_ORDER} bytes")
    with Scratch(labelled.sparkSession) as scratch:
        counts = scratch.store(count_grams(labelled, order))
        grams_per_language = max_grams // max(
            1, counts.select("lang").distinct().count()
        )
        grams = select_most_frequent(
            counts, F.lit(1), grams_per_language, per=["lang"]
        ).toArrow()
    trees = {
        language.as_py(): grams.filter(pc.equal(grams["lang"], language))
        for language in grams["lang"].unique()
    }
    return LanguageModels(
        order,
        {
            language: (tree["gram"].to_numpy(), tree["count"].to_numpy())
            for language, tree in trees.items()
        },
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, posterior ``score`` under equal priors, and code length in ``bits``.

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` with score 0 and
    null ``bits``, as does every text if ``models`` has no languages. Null and duplicate ids are passed through.
    """
    languages = sorted(models.counts)
    order = models.order

    def build_trees(
        counts: dict[str, tuple[np.ndarray, np.ndarray]],
    ) -> list[ContextTree]:
        return [ContextTree(*counts[language], order) for language in languages]

    get_trees = cache_per_worker(documents.sparkSession, build_trees, models.counts)

    def classify(texts: pa.Array) -> dict[str, pa.Array]:
        grams, offsets = extract_longest_grams(texts, order)
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        code_lengths = [
            segment_sums(tree.code_lengths(distinct_grams)[indices], offsets)
            for tree in get_trees()
        ]
        bits = np.array(code_lengths or [np.zeros(len(texts))])
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        known = has_letter & bool(languages)
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(
                np.where(known, bits.argmin(0), len(languages))
            ),
            "score": pa.array(known / np.exp2(bits.min(0) - bits).sum(0)),
            "bits": pa.array(bits.min(0), mask=~known),
        }

    return map_texts(documents, classify, "lang_pred string, score double, bits double")
