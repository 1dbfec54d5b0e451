from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lakeworks.llm.alignment import common_ends, link_figures
from lakeworks.llm.tokens import byte_letters, tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def test_common_ends_for_any_piece_size():
    rng = np.random.default_rng(0)
    for size in (0, 1, 5, 400):
        a, b = (np.unique(rng.integers(0, 600, n)) for n in (size, 300))
        for piece in (1, 2, 7, 1000):
            at_a, at_b = common_ends(a, b, piece)
            assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def _by_hand(rows):
    """Token by token, with the libraries' own encoders."""
    tokenizer, model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    byte_of = {c: byte for byte, c in enumerate(byte_letters())}
    docs, counts = [], Counter()
    for i, text in rows:
        text = text or ""
        a = [(x, bytes(byte_of[c] for c in tokenizer.id_to_token(x)))
             for x in tokenizer.encode(" " + text, add_special_tokens=False).ids]
        b = [(x, bytes([int(name[3:5], 16)]) if model.is_byte(x) else name.replace("▁", " ").encode())
             for x, name in zip(model.encode(text), model.encode(text, out_type=str))]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in (a, b)):
            a = b = []
        groups, links, at = [], [], [0, 0]
        group: tuple[list, list] = ([], [])
        sides = [list(a), list(b)]
        while sides[0] or sides[1]:
            k = 0 if at[0] <= at[1] else 1
            token, content = sides[k].pop(0)
            group[k].append(token)
            at[k] += len(content)
            if at[0] == at[1]:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                links.append((group[0][-1], group[1][-1]))
                group = ([], [])
        counts.update(links)
        docs.append((i, len(a), len(b), links, ";".join(groups)))
    best = {}
    for (_, second), n in counts.items():
        best[second] = max(n, best.get(second, 0))
    for i, n_a, n_b, links, text in docs:
        yield (i, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
               sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_alignment_matches_merging_by_hand(make_docs, odd_rows):
    texts = ["a▁b", "naïve café 日本語", "<|endoftext|> </s>", "  two  spaces\n\n", "🙂🙂", "\0", "no.,?! 1.5"]
    rows = [(i, text and text[:9000]) for i, text in odd_rows] + [(50 + k, text) for k, text in enumerate(texts)]
    rows += [(4, "again"), (None, "no id")]
    found = link_figures(make_docs(rows), A, B).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_by_hand(rows), key=str)


def test_empty_table(make_docs):
    assert link_figures(make_docs([]), A, B).count() == 0
