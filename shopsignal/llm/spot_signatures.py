"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs", SIGIR 2008).

A signature is a very common word (the anchor) plus the chain of content words that follows it. Anchors are frequent
in prose but rare in menus and banners, so a fingerprint captures the main content rather than the boilerplate.
Implemented entirely with built-in Spark functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import deduplicate_by_id, sanitize_text
from shopsignal.llm.expressions import let
from shopsignal.llm.joins import LEAST_LANE_ROWS, salted_join, salted_lookup
from shopsignal.storage import Scratch, store

# Articles and forms of "to be" and "to have", one line each for English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    der die das den dem ein eine einen ist sind war hat
    le la les un une est sont était ont
    el los las una es son fue ha
    """.split())
# Additional stop words in the same languages, skipped when building chains.
STOP_WORDS = tuple("""
    of and to in that it for with as on at by this from or not
    und zu von mit des im auf für als sich nicht
    de du et en que qui dans pour par sur au pas
    del y por con para se al lo no
    """.split())
_SIGNATURE_BITS = 48
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigs:
    """Spot signature extractor.

    A chain takes every ``distance``-th content word until it has ``chain`` words or the text ends. A text with fewer
    than ``min_signatures`` signatures (because it is short or in an unsupported language) also gets a signature at
    every word, so that such texts do not all match each other.
    """

    anchors: tuple[str, ...] = ANCHORS
    fillers: tuple[str, ...] = STOP_WORDS
    chain: int = 2
    distance: int = 1
    min_signatures: int = 3

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signature hashes; empty if the text is null or has no letters or digits."""

        def extract_signatures(words: Column) -> Column:
            def apply_fallback(anchored: Column) -> Column:
                has_enough = F.size(anchored) >= self.min_signatures
                return F.when(has_enough, anchored).otherwise(
                    F.array_union(anchored, self._at_every_word(words))
                )

            return let(F.array_distinct(self._at_anchors(words)), apply_fallback)

        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
        return F.sort_array(let(words, extract_signatures))

    def _signature(self, anchor: Column, words: Column, start: Column) -> Column:
        chain = (
            F.get(words, start + step * self.distance - 1)
            for step in range(1, self.chain + 1)
        )
        return F.shiftrightunsigned(F.xxhash64(anchor, *chain), 64 - _SIGNATURE_BITS)

    def _at_anchors(self, words: Column) -> Column:
        common_words = sorted({*self.anchors, *self.fillers})
        positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(common_words), pos))
        )

        def build_signatures(content_words: Column) -> Column:
            # The n-th common word (zero-based), at index pos, is preceded by pos - n content words.
            def signature_at(pos: Column, n: Column) -> Column:
                return F.when(
                    words[pos].isin(*self.anchors),
                    self._signature(words[pos], content_words, pos - n),
                )

            return F.array_compact(F.transform(positions, signature_at))

        return let(
            F.filter(words, lambda word: ~word.isin(common_words)), build_signatures
        )

    def _at_every_word(self, words: Column) -> Column:
        return F.transform(
            words, lambda word, pos: self._signature(word, words, pos + 1)
        )


def fingerprint(signatures: Column) -> Column:
    """Format a signature set as a string of space-separated hexadecimal values."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Assign a signature set to a partition based on its size.

    Boundaries grow by a factor of 1 / ``threshold``, so matching sets fall in the same or adjacent partitions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("a threshold of likeness is above 0 and at most 1")
    return F.floor(
        F.log(F.greatest(F.size(signatures), F.lit(1)))
        / (_ROUNDING_TOLERANCE - math.log(threshold))
    )


def jaccard_similarity(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two signature sets. Two empty sets score 1.

    Sets are compared only if their length partitions are equal or adjacent and their sizes allow them to reach
    ``threshold``. All other pairs score 0.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    non_adjacent = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        > 1
    )
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(non_adjacent | (min_size / max_size < threshold), 0.0)
        .otherwise(jaccard)
    )


def fingerprint_documents(
    documents: DataFrame, method: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return ``doc_id``, ``signatures`` and ``fingerprint`` for every row, including null and duplicate ids.

    A text that is null or has no letters or digits gets an empty fingerprint.
    """
    with_signatures = documents.select(
        "doc_id", method.signatures(sanitize_text()).alias("signatures")
    )
    return with_signatures.withColumn("fingerprint", fingerprint(F.col("signatures")))


def compare_versions(
    documents: DataFrame,
    versions: Sequence[str],
    extra_cols: Sequence[str] = (),
    threshold: float = 0.05,
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Compare each row's ``text`` with the texts in its ``versions`` columns, such as later crawls of a page.

    Returns ``doc_id``, the ``extra_cols``, the text's ``fingerprint``, and for each version
    ``<version>_fingerprint`` and its ``jaccard_similarity`` as ``near_<version>``. Null texts are treated as empty,
    and null and duplicate ids are passed through. Requires no shuffle.
    """
    aliases = {name: f"{name}_signatures" for name in ("text", *versions)}
    with_signatures = documents.select(
        "doc_id",
        *extra_cols,
        *(
            method.signatures(sanitize_text(name)).alias(alias)
            for name, alias in aliases.items()
        ),
    )
    baseline = F.col(aliases["text"])
    others = {name: F.col(aliases[name]) for name in versions}
    return with_signatures.select(
        "doc_id",
        *extra_cols,
        fingerprint(baseline).alias("fingerprint"),
        *(
            fingerprint(other).alias(f"{name}_fingerprint")
            for name, other in others.items()
        ),
        *(
            jaccard_similarity(baseline, other, threshold).alias(f"near_{name}")
            for name, other in others.items()
        ),
    )


def _build_postings(df: DataFrame, threshold: float) -> DataFrame:
    signatures = F.col("signatures")
    with_sizes = df.withColumns(
        {
            "size": F.size(signatures),
            "partition": length_partition(signatures, threshold),
        }
    )
    return with_sizes.select(
        "doc_id", "size", "partition", F.explode(signatures).alias("signature")
    )


def _find_candidate_pairs(
    query_df: DataFrame, corpus_df: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return (``query_id``, ``doc_id``) pairs of compatible sizes that share one of the query's rarest signatures."""
    query_postings = _build_postings(query_df, threshold)
    doc_postings = _build_postings(corpus_df, threshold)
    frequencies = scratch.store(
        doc_postings.select("signature", F.lit(False).alias("is_wanted"))
        .union(query_postings.select("signature", F.lit(True)))
        .groupBy("signature")
        .agg(F.count("*").alias("frequency"), F.max("is_wanted").alias("is_wanted"))
        .filter(F.col("is_wanted") | (F.col("frequency") > LEAST_LANE_ROWS))
    )
    size = F.col("size")
    query_size = F.col("query_size")
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "signature")))[
        "signature"
    ]
    max_missing = F.floor(query_size * (1 - threshold) + _ROUNDING_TOLERANCE).cast(
        "int"
    )
    probes = (
        salted_lookup(query_postings, frequencies, "signature", "frequency")
        .withColumnsRenamed(
            {"doc_id": "query_id", "size": "query_size", "partition": "query_partition"}
        )
        .groupBy("query_id", "query_size", "query_partition")
        .agg(F.slice(rarest_first, 1, max_missing + 1).alias("rarest"))
        .select(
            "query_id",
            "query_size",
            "query_partition",
            F.posexplode("rarest").alias("rarer", "signature"),
        )
    )
    # Positional filter: at a pair's rarest shared signature, all rarer query signatures are known to be missing.
    max_overlap = F.least(size, query_size - F.col("rarer"))
    return (
        salted_join(
            doc_postings, scratch.store(probes), frequencies, "signature", "frequency"
        )
        .filter(F.abs(F.col("partition") - F.col("query_partition")) <= 1)
        .filter(max_overlap / (size + query_size - max_overlap) >= threshold)
        .select("query_id", "doc_id")
        .distinct()
    )


def search_fingerprints(
    queries: DataFrame,
    documents: DataFrame,
    threshold: float = 0.8,
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """For each query, find every distinct fingerprint in ``documents`` with a similarity of at least ``threshold``.

    Returns ``query_id``, the smallest ``doc_id`` with that fingerprint, its number of ``copies`` and the Jaccard
    similarity as ``likeness``. A query probes only its own and adjacent length partitions, and only with its rarest
    signatures, since any match must contain at least one of them (prefix filtering). Frequent signatures and queries
    with many candidates are salted to limit skew. Texts without signatures match nothing. Rows with null ids are
    dropped and the rest are deduplicated by id (see ``deduplicate_by_id``).
    """
    similarity = jaccard_similarity(
        F.col("sought"), F.col("signatures"), threshold
    ).alias("likeness")
    with Scratch(documents.sparkSession) as scratch:
        query_df = scratch.store(
            fingerprint_documents(deduplicate_by_id(queries), method).select(
                "doc_id", "signatures"
            )
        )
        corpus_df = scratch.store(
            fingerprint_documents(deduplicate_by_id(documents), method)
            .groupBy("signatures")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        candidates = scratch.store(
            _find_candidate_pairs(query_df, corpus_df, threshold, scratch)
        )
        with_counts = query_df.toDF("query_id", "sought").join(
            candidates.groupBy("query_id").count(), "query_id"
        )
        pairs = salted_lookup(
            candidates, scratch.store(with_counts), "query_id", "count"
        ).join(corpus_df, "doc_id")
        return store(
            pairs.select("query_id", "doc_id", "copies", similarity).filter(
                F.col("likeness") >= threshold
            )
        )
