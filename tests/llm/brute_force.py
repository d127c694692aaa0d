"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations

HIGH_CONFIDENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def ngrams_or_whole(words: list[str], n: int) -> list[tuple[str, ...]]:
    return ngrams(words, min(n, len(words))) if words else []


def find_exact_duplicate_groups(texts: dict[int, str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups["".join(split_words(texts[doc_id]))].append(doc_id)
    return sorted(
        (doc_id, doc_ids[0], len(doc_ids), doc_id == doc_ids[0], sha256(content))
        for content, doc_ids in groups.items()
        for doc_id in doc_ids
    )


def find_near_duplicate_groups(
    texts: dict[int, str], n: int, threshold_pct: int
) -> list[tuple]:
    shingles = {
        doc_id: set(ngrams_or_whole(split_words(ascii_lower(text)), n))
        for doc_id, text in texts.items()
    }
    group_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_id, max_id = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], doc_id == group_ids[doc_id])
        for doc_id in texts
    )


def mask_repeated_ngrams(texts: dict[int, str], n: int) -> dict[int, list[str | None]]:
    """Return each document's words, replacing n-grams seen in an earlier document with None."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        doc_ngrams = ngrams(words, n)
        for start, ngram in enumerate(doc_ngrams):
            if ngram in seen:
                words[start : start + n] = [None] * n
        seen.update(doc_ngrams)
        result[doc_id] = words
    return result


def compute_contamination(
    texts: dict[int, str], benchmark_items: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in ngrams_or_whole(tokenize(text), 13):
            item_ids_by_ngram[ngram].add(item_id)
    result = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in sorted(texts.items()):
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(ngrams(tokens, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        item_ids_hash = sha256(",".join(sorted(map(str, matched_item_ids))))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        result.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_item_ids),
                item_ids_hash,
                is_contaminated,
            )
        )
    return result


def find_high_confidence_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in HIGH_CONFIDENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]
