"""Test token counting, encoding and decoding against the tokenizers library. The garbled texts are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shopsignal.llm import chunk_encoder, merge_transducer
from shopsignal.llm.bpe import (
    decode_documents,
    encode_documents,
    build_shared_chunk_cache,
)
from shopsignal.llm.chunk_encoder import ChunkEncoder, content_defined_chunks
from shopsignal.llm.queries import (
    COUNTING_TOKENIZER,
    TRAINING_TOKENIZER,
    token_counts,
    token_digests,
)
from shopsignal.llm.token_counts import TokenCounter, count_tokens, read_tokenizer_rules
from shopsignal.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    make_corpus_df,
    join_random_parts,
    generate_prose,
    sha256,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aeslrtvdmAZ0159'''.,!<|>  \n\t\r\x00\x1c\x85  　̧́​éßΣİ½²商😀가",
    *(
        "'ll",
        "'re",
        "the",
        "ing",
        "    ",
        "\n\n",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
BOTH_TOKENIZERS = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER]
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def reference_token_ids(name: str, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(0)
    non_whitespace = [fragment for fragment in FRAGMENTS if not fragment.isspace()]
    return [
        *(join_random_parts(rng, FRAGMENTS, 12) for _ in range(2000)),
        *(
            join_random_parts(rng, parts, 1500)
            for parts in (
                FRAGMENTS,
                non_whitespace,
                [*"abcdefgh"],
                [*" \n\t"],
                [*"019"],
            )
            * 8
        ),
        *(pattern * 5000 for pattern in ("a", "ab", " ", "=", "0", "'", "😀")),
    ]


def test_token_counts_match_reference(spark, any_corpus):
    texts = read_column_by_id(any_corpus, "text")
    assert collect_sorted_rows(token_counts(spark, any_corpus)) == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in zip(
            texts.items(), reference_token_ids(COUNTING_TOKENIZER, texts.values())
        )
    ]


@pytest.mark.parametrize("most_transitions", [50, merge_transducer.MOST_TRANSITIONS])
def test_transducer_counts_edge_cases_exactly_regardless_of_table_size(
    monkeypatch, most_transitions
):
    monkeypatch.setattr(merge_transducer, "MOST_TRANSITIONS", most_transitions)
    counts = TokenCounter(
        *read_tokenizer_rules(resolve_tokenizer_path(COUNTING_TOKENIZER))
    ).count(generate_edge_case_texts())
    assert counts.tolist() == list(
        map(len, reference_token_ids(COUNTING_TOKENIZER, generate_edge_case_texts()))
    )


def test_token_and_decoded_text_digests_match_reference(spark, any_corpus):
    texts = read_column_by_id(any_corpus, "text")
    tokenizer = load_reference_tokenizer(TRAINING_TOKENIZER)
    assert collect_sorted_rows(token_digests(spark, any_corpus)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            texts, reference_token_ids(TRAINING_TOKENIZER, texts.values())
        )
    ]


@BOTH_TOKENIZERS
@pytest.mark.parametrize("chunk_bits", [5, chunk_encoder.CHUNK_BITS])
def test_encoding_matches_reference_regardless_of_chunk_boundaries(
    monkeypatch, name, chunk_bits
):
    monkeypatch.setattr(chunk_encoder, "CHUNK_BITS", chunk_bits)
    encoder = ChunkEncoder(resolve_tokenizer_path(name).read_text(encoding="utf-8"), {})
    for texts in (generate_edge_case_texts(), [""], ["a"], ["", " ", ""]):
        encoded = encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist()
        for text, packed, ids in zip(
            texts, encoded, reference_token_ids(name, texts), strict=True
        ):
            assert memoryview(packed).cast("i").tolist() == ids, repr(text)


@BOTH_TOKENIZERS
def test_encoding_matches_reference_across_unicode_scripts(name):
    rng = random.Random(0)
    blocks = [
        *range(0, 0x3400, 0x80),
        *range(0xF900, 0x10000, 0x80),
        0x11900,
        0x1D100,
        0x1E900,
        0x1F600,
        0x30000,
    ]
    texts = [
        join_random_parts(
            rng, [*map(chr, range(block, block + 0x80)), *" aE1" * 10], 600
        )
        for block in blocks
    ]
    encoded = ChunkEncoder(
        resolve_tokenizer_path(name).read_text(encoding="utf-8"), {}
    ).encode(pa.array(texts))
    assert [
        memoryview(packed).cast("i").tolist() for packed in encoded.to_pylist()
    ] == reference_token_ids(name, texts)


def chunk_text(text: str) -> list[bytes]:
    return [
        chunk.encode()
        for chunk in content_defined_chunks(pa.array(["the text before it", text]))[
            1
        ].as_py()
    ]


def test_content_defined_chunking_is_shift_resistant():
    rng = random.Random(0)
    passage = generate_prose(rng, 3000)
    text = generate_prose(rng, 77) + passage + generate_prose(rng, 5)
    assert b"".join(chunk_text(text)) == text.encode()
    passage_chunks = chunk_text(passage)
    assert len(passage_chunks) > 10 and set(passage_chunks[2:-1]) <= set(
        chunk_text(text)
    )


def test_caches_shared_chunks_within_byte_budget(spark):
    rng = random.Random(0)
    definition = resolve_tokenizer_path(TRAINING_TOKENIZER).read_text(encoding="utf-8")
    common, rare, unique = (generate_prose(rng, 1000) for _ in range(3))
    documents = make_corpus_df(spark, [common] * 5 + [rare] * 2 + [unique])
    chunks = [set(chunk_text(text)) for text in (common, rare)]
    assert (
        set(build_shared_chunk_cache(documents, definition, 10**6))
        == chunks[0] | chunks[1]
    )
    assert (
        set(build_shared_chunk_cache(documents, definition, len(common) + 100))
        == chunks[0]
    )


def test_encoder_reads_shared_chunk_from_cache():
    definition = resolve_tokenizer_path(TRAINING_TOKENIZER).read_text(encoding="utf-8")
    cached = ChunkEncoder(definition, {}).encode(pa.array(["a marked chunk"]))
    encoder = ChunkEncoder(definition, {b"a shared chunk": cached[0].as_py()})
    assert encoder.encode(pa.array(["a shared chunk"])) == cached


@pytest.mark.parametrize("shared_bytes", [0, 10**6])
def test_byte_level_encoding_round_trips(spark, shared_bytes):
    texts = (EDGE_CASE_TEXTS + generate_edge_case_texts()[-60:]) * 2
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    decoded = decode_documents(
        encode_documents(make_corpus_df(spark, texts), tokenizer_path, shared_bytes),
        tokenizer_path,
    )
    assert collect_sorted_rows(decoded) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts, start=1)
    ]


@BOTH_TOKENIZERS
def test_decoding_matches_reference_and_skips_unknown_ids(spark, name):
    rng = random.Random(0)
    tokenizer = load_reference_tokenizer(name)
    id_lists = [
        [rng.randrange(rng.choice((256, 52_000))) for _ in range(rng.randint(0, 30))]
        for _ in range(200)
    ]
    rows = [*enumerate([-1, *ids, None] for ids in id_lists), (200, None)]
    decoded = decode_documents(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"),
        resolve_tokenizer_path(name),
    )
    assert collect_sorted_rows(decoded) == list(
        enumerate(tokenizer.decode_batch([*id_lists, []], skip_special_tokens=False))
    )


@pytest.mark.parametrize("operator", [count_tokens, encode_documents])
def test_rejects_unsupported_tokenizer(spark, tmp_path, operator):
    definition = json.loads(
        resolve_tokenizer_path(COUNTING_TOKENIZER).read_text(encoding="utf-8")
    )
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="random.json"):
        operator(make_corpus_df(spark, ["text"]), tmp_path / "random.json")
