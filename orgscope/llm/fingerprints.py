"""Fingerprint texts by content-defined chunks, and measure how much of one text another holds.

A gear hash over the last 16 bytes decides where a chunk ends, so the same passage is cut
the same way wherever it stands, and an edit only changes the chunks around it. Cuts are
normalised: they need a rarer hash before a chunk has its usual size and a more common one
after it, which keeps sizes close together.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orgscope.llm import packing

SMALLEST, USUAL, LARGEST = 16, 64, 256
RARE, COMMON = np.uint32(0xFF << 24), np.uint32(0xF << 24)  # 8 and 4 bits, which every byte in reach has shaped
ENTRY = 11  # hex digits of a chunk in a fingerprint: 8 of its digest, 3 of its length
GEAR = (packing.BYTE_VALUES >> np.uint64(32)).astype(np.uint32)


def _cut(begin: int, end: int, rare: list[int], common: list[int]) -> list[int]:
    """Where the chunks of one text end, given where its hashes allow a cut."""
    ends = []
    while end - begin > SMALLEST:
        at = bisect_left(rare, begin + SMALLEST)
        if at < len(rare) and rare[at] < begin + USUAL:
            begin = rare[at]
        else:
            at = bisect_left(common, begin + USUAL)
            begin = min(common[at] if at < len(common) else end, begin + LARGEST, end)
        if begin >= end:
            break
        ends.append(begin)
    return [*ends, end]


def _fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    gear = GEAR[data]
    for reach in (1, 2, 4, 8):
        gear[reach:] = gear[reach:] + (gear[:-reach] << np.uint32(reach))
    common = np.flatnonzero(gear & COMMON == 0)
    rare = common[gear[common] & RARE == 0]
    starts, ends, counts = [], [], []
    own_common, own_rare = np.searchsorted(common, offsets), np.searchsorted(rare, offsets)
    common, rare = (common + 1).tolist(), (rare + 1).tolist()
    for i, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        cuts = _cut(begin, end, rare[own_rare[i] : own_rare[i + 1]], common[own_common[i] : own_common[i + 1]]) if end > begin else []
        starts += [begin, *cuts[:-1]] if cuts else []
        ends += cuts
        counts.append(len(cuts))
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    digests = packing.RollingHash(packing.BYTE_VALUES[data]).spans(starts, ends) >> np.uint64(32)
    entries = [f"{x:0{ENTRY}x}" for x in (digests << np.uint64(12) | (ends - starts).astype(np.uint64)).tolist()]
    edges = np.r_[0, np.cumsum(counts)].astype(int)
    return ["".join(sorted(set(entries[a:b]))) for a, b in zip(edges[:-1], edges[1:])]


def fingerprint(text: Column) -> Column:
    """The set of a text's chunks, each as its digest and length, in one string; empty for null or no text.

    Equal texts have equal fingerprints. Its length follows the text's.
    """

    def chunks(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        data, offsets = packing.text_bytes(texts)
        for first, last in packing.slices(offsets, 1 << 19):
            own = offsets[first : last + 1]
            out += _fingerprints(data[own[0] : own[-1]], own - own[0])
        return pa.array(out, pa.string())

    return F.arrow_udf(chunks, "string")(text)


def containment(one: Column, other: Column) -> Column:
    """The share of one fingerprinted text, by length, whose chunks the other has too, from 0 to 1.

    An empty text is wholly contained in an empty one and not at all in others; null counts as empty.
    """

    def share(ones: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(ones.to_pylist(), others.to_pylist()):
            if (a or "") == (b or ""):
                out.append(1.0)
                continue
            a, b = ({x[i : i + ENTRY] for i in range(0, len(x or ""), ENTRY)} for x in (a, b))
            whole = sum(int(x[8:], 16) for x in a)
            out.append(sum(int(x[8:], 16) for x in a & b) / whole if whole else 0.0)
        return pa.array(out, pa.float64())

    return F.arrow_udf(share, "double")(one, other)
