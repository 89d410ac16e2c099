"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
import struct
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
from xxhash import xxh3_64_intdigest, xxh64_intdigest


def find_repeated_spans(rows, min_bytes):
    """Yield (id, duplicate byte spans, remaining bytes) for each (id, text) row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            first_seen.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for offset in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_seen[data[offset : offset + min_bytes]] < doc_id
            ):
                removed[offset : offset + min_bytes] = True
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(data)), removed.item)
            if is_dup
        ]
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), remaining


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_duplicate_groups(rows, width, threshold_percent=80):
    """Group (id, text) rows by Jaccard similarity.

    Yield (id, shingle count, canonical id, is canonical), where a group's minimum id is canonical.
    """
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right) if groups[i] != groups[j] else 0
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups, strict=True):
        ids = (rows[i][0] for i in range(len(rows)) if groups[i] == group)
        canonical_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def find_nearest_neighbours(vectors, query_ids, k):
    """Yield the exact top-k (query, rank, id, score) by inner product from an {id: vector} dict."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).cumsum(axis=1)[
            :, -1
        ]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        for rank, i in enumerate(top_k, 1):
            yield query_id, rank, ids.item(i), scores.item(i)


def collocations(rows, max_words, min_count, absorbed_percent=80):
    """Yield (lang, phrase, count, left count, right count, total words, score) from (lang, text)."""
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            counts[lang, ()] += len(words)
            for width in range(1, max_words + 1):
                starts = range(len(words) - width + 1)
                counts.update((lang, words[i : i + width]) for i in starts)
    frequent = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), n in frequent.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * n >= absorbed_percent * counts[lang, words[start:end]]
    }
    for lang, words in frequent.keys() - subsumed:
        n = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, k = min((2_000_000 * n // sum(pair), k) for k, pair in enumerate(splits))
        yield lang, " ".join(words), n, *splits[k], counts[lang, ()], score


def build_infilling_example(doc_id, text, config):
    """Return (unit count, form, prefix length, middle length, example) for a document."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if config.unit == "line" else text
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    has_sentinel = any(sentinel in text for sentinel in config.sentinels)
    if not text or has_sentinel or draws[2] % 100 >= config.percent:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = map(str.__add__, config.sentinels, parts)
    form = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    example = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return len(units), form, len(parts[0]), len(parts[1]), example


def karmarkar_karp_loads(lengths, n_windows):
    """Return the nonzero window loads computed by the largest differencing method.

    Repeatedly merge the two partitions with the largest spread, pairing the highest loads with the
    lowest. Ties are broken by input order.
    """
    partitions = [
        ([0] * (n_windows - 1) + [length], index)
        for index, length in enumerate(lengths)
    ]
    while len(partitions) > 1:
        partitions.sort(
            key=lambda partition: (partition[0][0] - partition[0][-1], partition[1])
        )
        (first, index), (second, _) = partitions[:2]
        partitions[:2] = [
            (sorted(map(sum, zip(first, second[::-1], strict=True))), index)
        ]
    return [load for loads, _ in partitions for load in loads if load]


def feistel_permute(index, size, seed):
    """Permute an index with eight Feistel rounds on a grid, cycle-walking until it is in range."""
    n_rows = math.isqrt(size - 1) + 1
    shape = n_rows, math.ceil(size / n_rows)
    while True:
        cell = list(divmod(index, shape[1]))
        for round_no in range(8):
            # Spark hashes its arguments in sequence, seeding each hash with the previous one.
            state = 42
            for fmt, value in (
                ("<q", seed),
                ("<i", round_no),
                ("<q", cell[1 - round_no % 2]),
            ):
                state = xxh64_intdigest(struct.pack(fmt, value), state)
            cell[round_no % 2] = (
                cell[round_no % 2] + state - (state >> 63 << 64)
            ) % shape[round_no % 2]
        if (index := cell[0] * shape[1] + cell[1]) < size:
            return index


def extract_quality_features(text, metadata_hashes):
    """Return the quality classifier's features for one text, keyed by feature index."""
    data = text.encode()
    words = data.lower().split()
    lines = [line for line in data.split(b"\n") if line]
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (data, words, lines))
    bigrams = list(pairwise(words))
    charsets = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    ]
    charsets += [".", ",;:", "!?", "\"'()-", "#$%&*+/<=>@[\\]^_`{|}~"]
    charset_counts = [sum(map(text.count, charset)) for charset in charsets]
    ratios = [
        (len(words) - len(set(words))) / n_words,
        sum(n * (n - 1) for n in Counter(words).values()) / n_words**2,
        sum(left == right for left, right in bigrams) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        *(n / n_bytes for n in (len(data) - sum(charset_counts), *charset_counts)),
    ]
    sizes = n_words, n_lines, n_bytes / n_words, n_words / n_lines
    features = dict(enumerate([*map(math.log, sizes), *map(math.sqrt, ratios), 1]))
    offset = len(features)
    features |= Counter(offset + value % 1024 for value in metadata_hashes)
    counts = Counter(offset + 1024 + xxh3_64_intdigest(word) % 65536 for word in words)
    l2_norm = math.hypot(*map(math.log1p, counts.values()))
    return features | {
        feature: math.log1p(n) / l2_norm for feature, n in counts.items()
    }
