"""A counting quotient filter (Pandey et al., "A General-Purpose Counting Filter", SIGMOD 2017), built in bulk.

A fingerprint's high bits (the quotient) determine its home slot, and only the remainder is stored. Remainders with
the same quotient form a sorted run that starts at the home slot or, if it is occupied, right after the previous run.
A sequential scan therefore recovers all fingerprints in sorted order, so filters can be merged losslessly.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_MAX_LOAD_FACTOR = 0.95


def _pack_bitmap(indices: np.ndarray, length: int) -> bytes:
    bits = np.zeros(length, bool)
    bits[indices] = True
    return np.packbits(bits).tobytes()


def _unpack_bitmap(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)


@dataclass(frozen=True)
class QuotientFilter:
    """Immutable counting quotient filter whose ``slots`` are each ``slot_bytes`` wide.

    A count greater than one is stored in the slot after its remainder. The bitmaps mark the occupied quotients,
    the last slot of each run, and the slots that hold counts.
    """

    remainder_bits: int
    slot_bytes: int
    occupieds: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "QuotientFilter":
        """Build the smallest filter that fits ``fingerprints``, which must be non-empty, sorted and distinct."""
        widths = 1 + (counts > 1)
        quotient_bits = min(
            fingerprint_bits, int(widths.sum() / _MAX_LOAD_FACTOR).bit_length()
        )
        remainder_bits = fingerprint_bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        packed_offsets = np.cumsum(widths) - widths
        slot_indices = packed_offsets + np.maximum.accumulate(
            quotients - packed_offsets
        )
        count_indices = slot_indices[counts > 1] + 1
        is_run_end = np.append(quotients[1:] != quotients[:-1], True)

        slots = np.zeros(slot_indices[-1] + widths[-1], "<i8")
        slots[slot_indices] = fingerprints & ((1 << remainder_bits) - 1)
        slots[count_indices] = counts[counts > 1]
        slot_bytes = max(1, (int(slots.max()).bit_length() + 7) // 8)
        return cls(
            remainder_bits,
            slot_bytes,
            occupieds=_pack_bitmap(quotients, 1 << quotient_bits),
            run_ends=_pack_bitmap((slot_indices + widths - 1)[is_run_end], len(slots)),
            counters=_pack_bitmap(count_indices, len(slots) + 1),
            slots=slots.view(np.uint8).reshape(-1, 8)[:, :slot_bytes].tobytes(),
        )

    @classmethod
    def merge(
        cls, filters: Iterable["QuotientFilter"], fingerprint_bits: int
    ) -> "QuotientFilter":
        """Merge filters of any size, summing counts per fingerprint. The stable sort exploits the presorted runs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        return cls.build(
            fingerprints[order[starts]],
            np.add.reduceat(counts[order], starts),
            fingerprint_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        raw_slots = np.frombuffer(self.slots, np.uint8).reshape(-1, self.slot_bytes)
        padded_slots = np.zeros((len(raw_slots) + 1, 8), np.uint8)
        padded_slots[:-1, : self.slot_bytes] = raw_slots
        slots = padded_slots.view("<i8").ravel()
        is_count = _unpack_bitmap(self.counters)

        # The n-th run belongs to the n-th occupied quotient; slots before that quotient's home slot are unused.
        slots_per_run = np.diff(
            np.flatnonzero(_unpack_bitmap(self.run_ends)), prepend=-1
        )
        quotients = np.repeat(
            np.flatnonzero(_unpack_bitmap(self.occupieds)), slots_per_run
        )
        slot_indices = np.flatnonzero(
            (np.arange(len(raw_slots)) >= quotients) & ~is_count[: len(raw_slots)]
        )
        fingerprints = (
            quotients[slot_indices] << self.remainder_bits | slots[slot_indices]
        )
        return fingerprints, np.where(
            is_count[slot_indices + 1], slots[slot_indices + 1], 1
        )
