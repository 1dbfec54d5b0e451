from __future__ import annotations

import random

from made_up_texts import prose

from lakeworks.llm.word_runs import find_runs, run_figures


def _runs(words):
    """Every period tried at every place."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _collapsed(words, runs):
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def _rows():
    rng = random.Random(2)
    for i in range(300):
        yield i, " ".join(rng.choices("ab" if i % 3 else "abcd", k=rng.randint(0, 70)))
    for i in range(300, 400):
        unit = prose(i, rng.randint(1, 9)) + rng.choice([" ", "\n", "\t\x0b "])
        yield i, prose(1000 + i, rng.randint(0, 9)) + "\r\n" + unit * rng.randint(1, 30) + prose(2000 + i, 5)


def test_runs_match_brute_force(make_docs, odd_rows):
    rows = [*_rows(), *((1000 + i, text) for i, text in odd_rows if i not in (7, 8)), (1004, "x " * 9), (None, "y " * 6)]
    found = {(r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"])
             for r in find_runs(make_docs(rows)).collect()}
    expected = set()
    for i, text in rows:
        words = [w for w in (text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
        runs = _runs(words)
        expected.add((i, len(words), tuple(runs), _collapsed(words, runs)))
    assert found == expected


def test_a_long_run_in_a_long_text(make_docs):
    row = run_figures(make_docs([(1, prose(1, 30_000) + " the end" * 20_000)])).first()
    assert (row["n_runs"], row["length"], row["period"], row["exponent_milli"]) == (1, 40_000, 2, 20_000_000)


def test_empty_table(make_docs):
    assert run_figures(make_docs([])).count() == 0
