"""Brute-force reference implementations of the operators."""

import hashlib
import html
import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh64_intdigest


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
            for i in starts
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(fingerprints: Sequence[int], max_distance: int) -> list[set[int]]:
    """Return the indices in each fingerprint's connected component, linking pairs by Hamming distance."""
    groups = [{i} for i in range(len(fingerprints))]
    for left, a in enumerate(fingerprints):
        for right, b in enumerate(fingerprints[:left]):
            if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[
                left
            ] is not groups[right]:
                merged = groups[left] | groups[right]
                for member in merged:
                    groups[member] = merged
    return groups


def find_baseline_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    secrets = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def min_max_shard_size(sizes: Sequence[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous splits, using dynamic programming."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], prefix_sums[i] - prefix_sums[: i + 1]).min()
                for i in range(len(prefix_sums))
            ]
        )
    return best[-1]


def nearest(
    ids: np.ndarray, vectors: np.ndarray, query_index: int, k: int = 10
) -> list[tuple[float, int]]:
    """Return (distance, id) pairs for the `k` nearest neighbours of the vector at `query_index`."""
    distances = np.linalg.norm(vectors.astype(float) - vectors[query_index], axis=1)
    return sorted(
        (distance, vec_id)
        for distance, vec_id in zip(distances, ids)
        if vec_id != ids[query_index]
    )[:k]


def extract_article_text(page_html: str) -> str:
    """Extract the article text, assuming the page has one `article` element that contains no boilerplate."""
    article = re.sub(
        "</?b>", "", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
