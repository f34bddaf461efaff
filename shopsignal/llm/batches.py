"""Utilities for passing size-bounded text batches and models to Python tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sized
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shopsignal.llm.corpus import sanitize_text

TARGET_BATCH_BYTES = 2**20
_CACHE_ENTRY_BYTES = 48

Built = TypeVar("Built")
Part = TypeVar("Part", bound=Sized)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``TARGET_BATCH_BYTES`` bytes or list elements in ``column``.

    Workers are reused across tasks, so unused Arrow memory is released after each input batch.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(
            length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(
            np.diff(end_offsets // TARGET_BATCH_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def group_by_size(items: Iterable[Part], target_size: int) -> Iterator[list[Part]]:
    """Group consecutive non-empty items, yielding each group once its total length reaches ``target_size``."""
    group, group_size = [], 0
    for item in filter(len, items):
        group.append(item)
        group_size += len(item)
        if group_size >= target_size:
            yield group
            group, group_size = [], 0
    if group:
        yield group


def map_texts(
    documents: DataFrame, batch_fn: Callable[[pa.Array], dict[str, Any]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of texts, returning ``doc_id`` and the output columns declared in ``schema``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **batch_fn(batch["text"])}
            )

    return select_id_and_text(documents).mapInArrow(
        map_partition, f"doc_id bigint, {schema}"
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        documents["doc_id"].cast("bigint"), sanitize_text().alias("text")
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their start offsets followed by the final end offset."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily builds ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. A new worker rebuilds the resource.
    """
    broadcast = spark.sparkContext.broadcast({"ingredients": args})

    def get_resource() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["ingredients"])
        return broadcast.value["built"]

    return get_resource


class BoundedCache(dict):
    """A dict that memoizes ``compute(key)`` on lookup and evicts all entries once it exceeds about ``budget`` bytes."""

    def __init__(self, compute: Callable[[Any], Any], budget: int):
        super().__init__()
        self._compute = compute
        self._budget = budget
        self._spent = 0

    def __missing__(self, key: Any) -> Any:
        value = self._compute(key)
        if self._spent > self._budget:
            self.clear()
            self._spent = 0
        self._spent += sys.getsizeof(key) + sys.getsizeof(value) + _CACHE_ENTRY_BYTES
        self[key] = value
        return value
