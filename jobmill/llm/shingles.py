"""Word shingling, MinHash signatures and in-task comparison of a bounded number of shingle sets."""

from collections.abc import Callable, Iterable, Sequence
from math import comb

import numpy as np
import xxhash

TOKENS = 128
TOKEN_BYTES = 2

_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(TOKENS)], "uint32"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BITS_MASK = (1 << TOKENS) - 1


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. A text with too few words is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER + hashes[
            offset : offset + len(shingles)
        ]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def summarize(
    text: bytes, shingle_words: int
) -> tuple[int, bytes | None, bytes, bytes]:
    """Return the shingle count, 128-bit fingerprint, MinHash tokens and 2-bit MinHash sketch."""
    shingles = shingle_set(text, shingle_words)
    if not len(shingles):
        return 0, None, b"", b""
    high_bits = (shingles >> 32).astype(np.uint32)[:, None]
    chunks = (
        high_bits[start : start + 1024] for start in range(0, len(high_bits), 1024)
    )
    min_hashes = np.minimum.reduce(
        [(chunk * _MULTIPLIERS).min(axis=0) for chunk in chunks]
    )
    tokens = (min_hashes ^ min_hashes >> 16).astype("<u2")
    sketch = np.packbits(np.append(tokens & 1, tokens & 2))
    return (
        len(shingles),
        xxhash.xxh3_128_digest(shingles),
        tokens.tobytes(),
        sketch.tobytes(),
    )


def sketch_tolerance(similarity: float, false_negative_rate: float) -> int:
    """Return the sketch token mismatches to allow at `similarity` for a given false negative rate."""
    p_mismatch = 0.75 * (1 - similarity)
    tail_prob = 0.0
    for k in range(TOKENS, 0, -1):
        tail_prob += comb(TOKENS, k) * p_mismatch**k * (1 - p_mismatch) ** (TOKENS - k)
        if tail_prob > false_negative_rate:
            return k
    return 0


def make_sketch_predicate(
    sketches: Iterable[bytes], tolerance: int
) -> Callable[[int, int], bool]:
    """Build a predicate testing if the sketches at two indices differ in at most `tolerance` tokens."""
    bits = [int.from_bytes(sketch) for sketch in sketches]

    def is_candidate_pair(i: int, j: int) -> bool:
        diff_bits = bits[i] ^ bits[j]
        return (
            (diff_bits | diff_bits >> TOKENS) & _LOW_BITS_MASK
        ).bit_count() <= tolerance

    return is_candidate_pair


def make_jaccard_predicate(
    sets: Sequence[np.ndarray], min_percent: int
) -> Callable[[int, int], bool]:
    """Build a predicate testing if the full sets at two indices meet the Jaccard threshold."""
    sizes = [len(shingles) for shingles in sets]
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # Only shingles found in at least two sets can be in an intersection, so only those get a bit.
    is_shared = counts > 1
    bit_indices, masks = np.cumsum(is_shared) - 1, []
    for set_codes in np.split(codes, np.cumsum(sizes)[:-1]):
        bitmap = np.zeros(bit_indices[-1] + 1, bool)
        bitmap[bit_indices[set_codes[is_shared[set_codes]]]] = True
        masks.append(int.from_bytes(np.packbits(bitmap).tobytes()))

    def is_similar(i: int, j: int) -> bool:
        intersection_size = (masks[i] & masks[j]).bit_count()
        return 100 * intersection_size >= min_percent * (
            sizes[i] + sizes[j] - intersection_size
        )

    return is_similar


def find_components(
    members: Iterable[int],
    is_linked: Callable[[int, int], bool],
    core: Sequence[int] = (),
) -> list[list[int]]:
    """Return the connected components of `members` plus a `core` that is known to be connected.

    The core's component comes first and starts with the core members. Pairs that are already
    connected are skipped, so a clique costs one comparison per member.
    """
    components = [list(core)] if core else []
    for member in members:
        adjacent = [
            comp
            for comp in components
            if any(is_linked(member, other) for other in comp)
        ]
        if not adjacent:
            components.append([member])
            continue
        adjacent[0].append(member)
        for comp in adjacent[1:]:
            adjacent[0].extend(comp)
            components.remove(comp)
    return components
