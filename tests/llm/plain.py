"""Plain-Python versions of what the corpus operators compute, for small made-up texts."""

import re
from collections import Counter

WORD = re.compile("[^\x20\x09-\x0d]+")
LETTERS_AND_DIGITS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def contamination(text, items, width=13):
    """Words, hit words and the items found."""
    words, hit, found = LETTERS_AND_DIGITS.findall(lower(text or "")), set(), set()
    for name, item in items:
        own = LETTERS_AND_DIGITS.findall(lower(item or ""))
        size = min(width, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for k in range(len(words) - size + 1):
                if words[k : k + size] == own[i : i + size]:
                    found.add(str(name))
                    hit.update(range(k, k + size))
    return len(words), len(hit), sorted(found)


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text), len(lines) - len(set(lines)), len(covered)


def without_byte_repeats(texts, width=400):
    data = [(x or "").encode() for x in texts]
    counts = Counter(x[i : i + width] for x in data for i in range(len(x) - width + 1))
    left = []
    for x in data:
        gone = {k for i in range(len(x) - width + 1) if counts[x[i : i + width]] > 1 for k in range(i, i + width)}
        left.append(bytes(b for k, b in enumerate(x) if k not in gone))
    return left


def without_word_repeats(rows, width=50):
    first = {}
    split = {i: WORD.findall(x or "") for i, x in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][k : k + width]), i)
    left = {}
    for i, words in split.items():
        gone = {n for k in range(len(words) - width + 1) if first[tuple(words[k : k + width])] < i for n in range(k, k + width)}
        left[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    return left
