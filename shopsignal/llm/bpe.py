"""BPE encoding and decoding, with a token cache for chunks shared across documents.

Spark counts the digests of all content-defined chunks, and the most frequent chunks are encoded once for the whole
corpus. Tasks look up their documents' chunks in that cache, encode the misses, and repair the tokens at chunk
boundaries (see ``chunk_encoder``). Neither documents nor their tokens are shuffled.
"""

import json
from collections.abc import Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    split_batches,
    text_bytes,
)
from shopsignal.llm.chunk_encoder import (
    MIN_CHUNK_BYTES,
    ChunkEncoder,
    content_defined_chunks,
)
from shopsignal.llm.frequent import select_most_frequent
from shopsignal.llm.joins import broadcast_if_small
from shopsignal.llm.packed import ID_BYTES
from shopsignal.llm.vocabulary import load_tokenizer, token_bytes
from shopsignal.llm.word_encoder import WordEncoder
from shopsignal.storage import Scratch

# A supported tokenizer must produce the same ids whether these words are encoded separately or concatenated.
_PROBE_WORDS = ("One", " can't", "  say,", "\n\n12", " !?", "\tend")


def _read_definition(tokenizer: str | PathLike) -> str:
    """Read a tokenizer's JSON file, rejecting tokenizers that are non-deterministic or whose tokens can span words."""
    definition = Path(tokenizer).read_text(encoding="utf-8")
    config = json.loads(definition)
    loaded_tokenizer = load_tokenizer(definition)

    def encode_text(text: str) -> list[int]:
        return loaded_tokenizer.encode(text, add_special_tokens=False).ids

    def is_supported_token(token: dict) -> bool:
        is_short_word = (
            token["content"].split() == [token["content"]]
            and len(token["content"]) <= MIN_CHUNK_BYTES
        )
        return is_short_word and not (
            token["single_word"] or token["lstrip"] or token["rstrip"]
        )

    try:
        WordEncoder(definition)
    except ValueError as error:
        raise ValueError(f"{tokenizer} cannot be used: {error}") from error
    if [token for word in _PROBE_WORDS for token in encode_text(word)] != encode_text(
        "".join(_PROBE_WORDS)
    ):
        raise ValueError(f"{tokenizer} does not encode each word on its own")
    if not all(map(is_supported_token, config["added_tokens"])):
        raise ValueError(
            f"{tokenizer} has special tokens that are long or depend on their surroundings"
        )
    return definition


def _build_decode_table(definition: str) -> tuple[pa.Array, bytes]:
    """Return a lookup table from token id to decoded bytes, and the separator to insert between tokens."""
    config = json.loads(definition)
    tokenizer = load_tokenizer(definition)
    tokens = [
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    if config["decoder"] is None:
        return pa.array([token.encode() for token in tokens]), b" "
    if config["decoder"]["type"] != "ByteLevel":
        raise ValueError(
            "only tokenizers with a byte-level decoder or none can be decoded"
        )
    added_tokens = {token["content"] for token in config["added_tokens"]}
    return (
        pa.array(
            [
                token.encode() if token in added_tokens else token_bytes(token)
                for token in tokens
            ]
        ),
        b"",
    )


def _decode(ids: pa.Array, decode_table: pa.Array, separator: bytes) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_vocab = (flat_ids >= 0) & (flat_ids < len(decode_table))
    offsets = lengths_to_offsets(in_vocab)[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, decode_table.take(flat_ids[in_vocab])),
        separator,
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


def _chunk_documents(documents: DataFrame) -> DataFrame:
    def chunk_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"chunks": content_defined_chunks(texts)}

    chunks = map_texts(documents, chunk_batch, "chunks array<string>").select(
        "doc_id", F.explode("chunks").alias("text")
    )
    return chunks.withColumn("digest", F.xxhash64("text"))


def build_shared_chunk_cache(
    documents: DataFrame, definition: str, max_bytes: int
) -> dict[bytes, bytes]:
    """Map the most frequent recurring chunks in the corpus to their tokens, up to ``max_bytes`` of text.

    Only digests are aggregated. The text of each selected chunk is then fetched from one document that contains it.
    """
    get_encoder = cache_per_worker(documents.sparkSession, ChunkEncoder, definition, {})

    def encode_batch(chunks: pa.Array) -> dict[str, pa.Array]:
        return {
            "chunk": chunks.cast(pa.binary()),
            "tokens": get_encoder().encode_chunks(chunks).cast(pa.binary()),
        }

    with Scratch(documents.sparkSession) as scratch:
        recurring_digests = scratch.store(
            _chunk_documents(documents)
            .groupBy(
                "digest",
                F.greatest(F.octet_length("text"), F.lit(MIN_CHUNK_BYTES)).alias(
                    "bytes"
                ),
            )
            .agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("count") > 1)
        )
        top_digests = select_most_frequent(
            recurring_digests, F.col("bytes"), max_bytes
        ).select("doc_id", "digest")
        top_digests = broadcast_if_small(scratch.store(top_digests))
        source_docs = documents.select("doc_id", "text").join(
            top_digests, "doc_id", "left_semi"
        )
        chunks = (
            _chunk_documents(source_docs)
            .join(top_digests, ["doc_id", "digest"], "left_semi")
            .distinct()
        )
        encoded = map_texts(
            chunks, encode_batch, "chunk binary, tokens binary"
        ).toArrow()
    return dict(zip(encoded["chunk"].to_pylist(), encoded["tokens"].to_pylist()))


def encode_documents(
    documents: DataFrame,
    tokenizer: str | PathLike,
    shared_bytes: int = 2**23,
    also_decode: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, matching ``tokenizers`` with ``add_special_tokens=False``.

    ``shared_bytes`` limits the text in the broadcast chunk cache and never affects the result. With 0, the cache is
    disabled and the corpus is read only once. ``also_decode`` adds a ``decoded`` column in the same pass. Null or
    empty text produces no tokens. Null and duplicate ids are passed through, and row order is preserved.
    """
    spark = documents.sparkSession
    definition = _read_definition(tokenizer)
    chunk_cache = (
        build_shared_chunk_cache(documents, definition, shared_bytes)
        if shared_bytes
        else {}
    )
    get_encoder = cache_per_worker(spark, ChunkEncoder, definition, chunk_cache)
    decode_table = (
        spark.sparkContext.broadcast(_build_decode_table(definition))
        if also_decode
        else None
    )

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        tokens, offsets = text_bytes(get_encoder().encode(texts))
        ids = pa.ListArray.from_arrays(offsets // ID_BYTES, tokens.view(np.int32))
        return (
            {"ids": ids, "decoded": _decode(ids, *decode_table.value)}
            if also_decode
            else {"ids": ids}
        )

    return map_texts(
        documents, encode_batch, "ids array<int>" + ", decoded string" * also_decode
    )


def decode_documents(encoded: DataFrame, tokenizer: str | PathLike) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``, including special tokens, matching the tokenizers library.

    Unknown and null ids are skipped, a null ``ids`` list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    decode_table = encoded.sparkSession.sparkContext.broadcast(
        _build_decode_table(_read_definition(tokenizer))
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode(batch["ids"], *decode_table.value),
                }
            )

    return encoded.select(encoded["doc_id"].cast("bigint"), "ids").mapInArrow(
        decode_partition, "doc_id bigint, text string"
    )
