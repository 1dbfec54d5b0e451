from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece

from lakeworks.llm.pieces import SPACE, PieceVocabulary, encoding_figures
from lakeworks.llm.tokens import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_equal_the_library_on_random_texts(library):
    vocabulary, rng = PieceVocabulary(MODEL), random.Random(1)
    names = [library.id_to_piece(i).replace(SPACE, " ") for i in range(300, 32_000)]
    for k in range(6000):
        text = (" " * rng.randint(0, 70) + rng.choice(["", "a", "x y"]) + " " * rng.randint(0, 40),
                "".join(rng.choices("abcdehinorst ", k=rng.randint(1, 40))),
                "".join(rng.choices(names, k=rng.randint(1, 12))),
                "".join(rng.choices('aé日\n\t ▁🙂́x0.=/-"(', k=rng.randint(1, 30))))[k % 4]
        found = vocabulary.encode((" " + text).replace(" ", SPACE)) if text else []
        assert found == library.encode(text), repr(text)


def test_documents_match_the_library(library, make_docs, odd_rows):
    texts = ["  a  b ", "a▁b", "end.\n", "x,\ty", "</s> <s>", " ", "\0", "no.,?! 1.5", None]
    rows = [*odd_rows, *((50 + k, text) for k, text in enumerate(texts)), (4, "again"), (None, "no id")]
    expected = []
    for i, text in rows:
        ids = [*library.encode(text or ""), library.eos_id()]
        expected.append((i, len(ids), *(hashlib.sha256(x.encode()).hexdigest()
                                        for x in (" ".join(map(str, ids)), library.decode(ids)))))
    assert sorted(map(tuple, encoding_figures(make_docs(rows), MODEL).collect()), key=str) == sorted(expected, key=str)


def test_empty_table(make_docs):
    assert encoding_figures(make_docs([]), MODEL).count() == 0
