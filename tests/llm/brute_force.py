"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    count = max(1, len(words) - width + 1) if words else 0
    return frozenset(tuple(words[i : i + width]) for i in range(count))


def jaccard_components(
    rows: list[tuple], width: int = 5, percent: int = 75
) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, n_links)` from all pairs that share a shingle."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingle_set in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingle_set for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            [
                j
                for j, overlap in overlaps.items()
                if 100 * overlap
                >= percent * (len(shingle_set) + len(shingle_sets[j]) - overlap)
            ]
        )
    result = []
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = {i}, {i}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited |= frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        result.append((doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])))
    return result


def remove_duplicate_substrings(rows: list[tuple], length: int) -> list[tuple]:
    """Return `(doc_id, n_bytes, retained bytes, removed spans)` by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        retained = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        result.append(
            (
                doc_id,
                len(text),
                retained,
                [run.span() for run in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return result


def contamination(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    """Return `(doc_id, n_words, hit_words, item_ids)` by testing every n-gram at every position."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(1, len(tokens) - window + 1) if tokens else 0):
            item_ids_by_ngram[tokens[i : i + window]].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    result = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if tokens[i : i + length] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids_by_ngram[tokens[i : i + length]]
        result.append(
            (
                doc_id,
                len(tokens),
                sorted(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def top_k_by_dot_product(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    """Return the top `k` `(query_id, rank, id, score)` rows per query by scoring all pairs."""
    result, max_score = [], 2**63 - 1
    for query_id, query in queries:
        scores = [
            (
                max(
                    -max_score,
                    min(max_score, -sum(a * b for a, b in zip(query, vector))),
                ),
                candidate_id,
            )
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        result += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in ranked
        ]
    return result
