"""Pure-Python reference implementations of the operators, written for clarity over speed."""

import math
import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def compute_quality_counts(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(
    sets: dict[int, frozenset], threshold_pct: int = 80
) -> set[tuple[int, int]]:
    pairs = set()
    for left, right in combinations(sorted(sets), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            pairs.add((left, right))
    return pairs


def find_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def has_ngram_overlap(text: str | None, item: str | None) -> bool:
    """Return whether any alignment matches 11 of 13 consecutive words, or all of a shorter item."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (s or "").lower()) for s in (text, item)
    )
    for shift in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 7 else ()
    ):
        matches = [
            0 <= i + shift < len(doc_words) and doc_words[i + shift] == w
            for i, w in enumerate(item_words)
        ]
        if any(
            sum(matches[i : i + 13]) >= min(11, len(item_words))
            for i in range(len(item_words))
        ):
            return True
    return False


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if pii_type == "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
        if pii_type == "card":
            luhn = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 13 <= len(digits) <= 19 and luhn % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def compute_leave_one_out_losses(
    texts: list, in_target: list, order: int, prior_weight: float
) -> list[tuple]:
    """Return each text's target and background loss, excluding its own n-grams from both models."""
    doc_words = [WORD_PATTERN.findall((text or "").lower()) for text in texts]
    word_counts = Counter(word for words in doc_words for word in words)
    vocab = {word for word in word_counts if word_counts[word] >= 2}
    doc_tokens = [
        [w if w in vocab else "<unk>" for w in words] + ["<end>"] for words in doc_words
    ]

    def get_ngrams_at(tokens: list, pos: int) -> list[tuple]:
        padded = ["<end>", *tokens[max(pos - order, 0) : pos + 1]]
        return [tuple(padded[-n:]) for n in range(1, min(order, len(padded)) + 1)]

    ngram_counts = [
        Counter(g for i in range(len(tokens)) for g in get_ngrams_at(tokens, i))
        for tokens in doc_tokens
    ]
    target_size = sum(
        len(tokens) for tokens, is_target in zip(doc_tokens, in_target) if is_target
    )

    def compute_losses(train_mask: list) -> list[float]:
        train_counts, train_size = Counter(), 0
        for row in (row for row, in_train in enumerate(train_mask) if in_train):
            train_counts.update(ngram_counts[row])
            train_size += len(doc_tokens[row])
        scale = target_size / max(train_size, 1)
        losses = []
        for tokens, doc_counts, in_train in zip(doc_tokens, ngram_counts, train_mask):
            loo_counts = {
                g: scale * (train_counts[g] - in_train * doc_counts[g])
                for g in doc_counts
            }
            loss = 0.0
            for pos in range(len(tokens)):
                unigram, *higher_order = get_ngrams_at(tokens, pos)
                p = (loo_counts[unigram] + 1) / (
                    scale * (train_size - in_train * len(tokens)) + len(vocab) + 2
                )
                for ngram in higher_order:
                    p = (loo_counts[ngram] + prior_weight * p) / (
                        loo_counts[ngram[:-1]] + prior_weight
                    )
                loss -= math.log(p)
            losses.append(loss / len(tokens))
        return losses

    return list(
        zip(
            compute_losses([bool(is_target) for is_target in in_target]),
            compute_losses([True] * len(texts)),
        )
    )
