"""Synthetic corpora and brute-force reference implementations of the operators."""

import random
import re
from itertools import combinations

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"


def make_docs(records):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    internal_names = (
        "block row size score shard slot digest key id start rank label kept".split()
    )
    extra_cols = [f"'extra' AS {name}" for name in internal_names]
    return make_df(DOCS_SCHEMA, records).selectExpr(
        "*", *extra_cols, "map(1, 2) AS `odd.name`"
    )


def generate_prose(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyzé"):
    """Generate ``num_words`` words of random text, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in ``text`` with placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


# Synthetic edge cases: null, empty, blank, non-alphabetic, non-ASCII, periodic and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 34 !!",
    "x",
    "İstanbul ÉTÉ 漢字 \U0001f600\x00 a\u00a0 b\u2003 c  it's <|endoftext|>\n\n",
    "ab" * 400,
    generate_prose("long", 30_000),
]


def mask_to_spans(mask):
    """Return the maximal runs of ones in ``mask`` as half-open ranges."""
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]


def brute_force_repeats(records, length):
    """Return each document's removed spans and remaining bytes using a sliding-window scan."""
    seen, results = set(), {}
    for doc_id, text in sorted(records):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = mask_to_spans(duplicate_mask), remaining
    return results


def shingle_set(text, width=5):
    """Return the distinct ``width``-word shingles. A shorter, non-empty text is a single shingle."""
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_similar_pairs(records, threshold_pct=75, width=5):
    """Compare all document pairs and return the Jaccard similarities that meet the threshold."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in records}
    similarities = {}
    for left, right in combinations(sorted(shingles), 2):
        overlap = len(shingles[left] & shingles[right])
        union_size = len(shingles[left]) + len(shingles[right]) - overlap
        if overlap and 100 * overlap >= threshold_pct * union_size:
            similarities[left, right] = overlap / union_size
    return similarities


def brute_force_duplicate_groups(records, threshold_pct=75, width=5):
    """Return (id, shingle count, smallest id in the connected component) for each document."""
    groups = {doc_id: doc_id for doc_id, _ in records}
    for left, right in brute_force_similar_pairs(records, threshold_pct, width):
        low, high = sorted([groups[left], groups[right]])
        groups = {
            doc_id: low if group_id == high else group_id
            for doc_id, group_id in groups.items()
        }
    return [
        (doc_id, len(shingle_set(text, width)), groups[doc_id])
        for doc_id, text in records
    ]
