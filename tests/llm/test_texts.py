from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from made_up_texts import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeworks.llm import decontamination, line_dedup, packing, quality_rules, repeated_text, token_files
from lakeworks.llm.tokens import TextEncoder, tokenizer_file, vocabulary_ids


ODD_SPACES = ["", " ", "  ", " x", "x ", "a  b c", "a   b \n\n c", "end\n", "\ttab\r\n x", "日本語 \u3000 x", "a\x1c b", "\ue000 a b",
              "it's 12 345, no?!", "é é ΑΣ σ İ", "a <|endoftext|> b", "a<|endoftext|>b  <|startoftext|> c."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain", [False, True])
def test_remembered_words_give_the_same_ids(name, plain, odd_rows):
    texts = [t or "" for _, t in odd_rows] + ODD_SPACES
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = plain
    encoder = TextEncoder(vocabulary_ids(tokenizer_file(name), plain), ",.?!", max_segments=20)
    for _ in range(2):
        ids, ends = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [
            library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_piece_once(make_docs, odd_rows):
    texts = [*odd_rows, *((50 + k, text) for k, text in enumerate(ODD_SPACES))]
    rows = packing.pack_documents(make_docs(texts), tokenizer_file("byte_bpe_50k.json"), max_length=64).collect()
    library, expected = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), set()
    for i, text in texts:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        expected |= {(i, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert len(rows) == len(expected) and {tuple(r)[:5] for r in rows} == expected
    sequences: dict = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 1


def test_packing_uses_up_a_histogram():
    counts = np.zeros(101, np.int64)
    counts[[70, 30, 50, 25, 100]] = 1000, 1000, 400, 800, 5
    plan = packing.pack_lengths(counts)
    used = np.zeros(101, np.int64)
    for repeats, lengths in plan:
        assert sum(lengths) <= 100
        np.add.at(used, lengths, repeats)
    assert (used == counts).all()
    assert sum(repeats for repeats, _ in plan) == 1000 + 200 + 200 + 5


def test_elias_fano_gives_back_every_value():
    rng = np.random.default_rng(0)
    for values in ([0], [0, 0, 0], np.cumsum(rng.integers(0, 900, 1500)), np.append(np.arange(700), 10 ** 8)):
        code = token_files.EliasFano.from_bytes(token_files.EliasFano.of(np.array(values)).to_bytes())
        assert code.values().tolist() == list(values)
        assert [code.select(i) for i in range(len(values))] == list(values)


def test_token_files_round_trip(spark, make_docs, odd_rows, tmp_path):
    path, vocabulary = str(tmp_path / "tokens"), tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(make_docs(odd_rows), path, vocabulary)
    found = {r["doc_id"]: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in odd_rows:
        ids = [*Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i][1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.token_document(spark, path, 2) == [2]
    assert len(token_files.token_document(spark, path, 8)) == found[8]["n_tokens"]
    assert token_files.token_document(spark, path, 99) == []


def _repeats(rows, length=50):
    earlier: dict = {}
    for i, text in sorted(rows):
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for k in range(len(body) - length + 1):
            gone[k:k + length] |= earlier.setdefault(body[k:k + length], i) < i
        rest = bytes(np.frombuffer(body, np.uint8)[~gone])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        yield i, len(body), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest(), rest


@pytest.mark.parametrize("ids_repeat", [False, True])
def test_repeated_text_matches_brute_force(make_docs, ids_repeat):
    shared = prose(3, 30)
    rows = [(i, prose(100 + i, 40) + shared[i:i + 45 + i] + prose(200 + i, 9)) for i in range(25)]
    rows += [(30, None), (31, ""), (32, "ab" * 300), (33, "ba" * 400), (34, "x" * 49), (35, "x" * 50), (36, "x" * 51),
             (37, rows[3][1]), (38, "é" * 60), (39, rows[3][1][:50])]
    line = prose(5, 14)
    rows += [(40, prose(6, 20) + line + prose(7, 20)), (41, "\n".join([line] * 5))]
    if ids_repeat:
        rows += [(41, prose(8, 60) + shared), (41, "short"), (24, prose(9, 9) + line + shared)]
    found = {tuple(r) for r in repeated_text.remove_repeats(make_docs(rows)).collect()}
    assert {(*r[:5], bytes(r[5])) for r in found} == set(_repeats(rows))


def test_phrases_around_a_frequent_line_are_spread_over_tasks(make_docs, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 4000)
    line = prose(5, 9)[:52]
    rows = [(i, f"{prose(i, 5)[:25]}{i}\n{line}\n{i}{prose(1000 + i, 5)[:25]}") for i in range(300)]
    docs = make_docs(rows)
    assert {(*r[:5], bytes(r[5])) for r in repeated_text.remove_repeats(docs).collect()} == set(_repeats(rows))
    texts = docs.selectExpr("doc_id", "0L as text_hash", "cast(text as binary) as body")
    crowded = repeated_text.crowded_triggers(texts, 8, 50)

    def largest_share(*crowded):
        found = repeated_text._record_rows(
            texts, 8, lambda values: repeated_text.phrase_records(values["body"].as_py(), 50), *crowded)
        sizes = [r[0] for r in found.where("not known").groupBy("bucket").agg(F.sum(F.octet_length("data")))
                 .select("sum(octet_length(data))").collect()]
        return max(sizes) / sum(sizes)

    assert largest_share(crowded) < 0.25 < largest_share()


def _lines_left(rows, chars_per_edit=20):
    seen: list = []
    for i, text in sorted(rows):
        left = []
        for line in (text or "").split("\n"):
            bare = line.strip(" \t\r")
            if not any(bare == old or min(len(bare), len(old)) >= chars_per_edit and _one_edit(bare, old)
                       for old in seen) or not bare:
                left.append(line)
            seen.append(bare)
        yield i, None if text is None else "\n".join(left)


def _one_edit(a, b):
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)):] == b[k + 1:]


def test_line_dedup_matches_brute_force(make_docs, odd_rows):
    base = "the quick brown fox jumps over the lazy dog and runs away from here"
    edits = [base, base[:10] + "X" + base[11:], base[:30] + base[31:], base + "!", "Z" + base, base[:5] + "YY" + base[7:],
             base[:-1], "  " + base + "\t", "short", "shirt", "short"]
    rows = [*odd_rows, *((20 + k, f"{prose(k, 12)}\n{line}\n\nlast {k} of all these lines here") for k, line in
                         enumerate(edits)), (50, "\n".join(edits))]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(make_docs(rows)).select(
        "doc.doc_id", "text").collect()}
    assert found == dict(_lines_left(rows))


def test_leaks_are_found_despite_edits(spark, make_docs):
    item = prose(7, 30)
    words = item.split()
    changed = " ".join([*words[:4], "other", *words[5:15], "extra", *words[15:27], *words[28:]])
    far = " ".join(w if k % 3 else "other" for k, w in enumerate(words))
    docs = make_docs([(1, prose(1, 50) + " " + item.upper() + " " + prose(2, 50)), (2, prose(3, 20) + "\n" + changed),
                      (3, far), (4, None), (5, ""), (6, prose(4, 300))])
    items = spark.createDataFrame([(9, item, "x"), (8, "yes", "y"), (7, None, "z"), (6, "", "")],
                                  "item_id long, text string, doc_id string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.leaked_items(docs, items).collect()}
    assert {key: r["n_edits"] for key, r in found.items()} == {(1, 9): 0, (2, 9): 3}
    text = prose(1, 50) + " " + item.upper()
    assert text[found[1, 9]["start"]:found[1, 9]["end"]] == item.upper().rstrip(".,")
    clean = decontamination.without_leaks(docs, items)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {3, 4, 5, 6}


def test_short_and_unspaced_items_are_found(spark, make_docs):
    japanese = "吾輩は猫である。名前はまだ無い。どこで生れたかとんと見当がつかぬ。"
    docs = make_docs([(1, "He said: Forty-two, twice!"), (2, "forty three two"), (3, "昔々" + japanese.replace("猫", "犬") + "と言う"),
                      (4, "吾輩は犬")])
    items = spark.createDataFrame([(1, "forty two"), (2, japanese), (3, "...")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["n_edits"]) for r in decontamination.leaked_items(docs, items).collect()}
    assert found == {(1, 1, 0), (3, 2, 1)}


def _nearest(pattern, words):
    """Edit distance in words to the nearest passage, by the full table."""
    row = [0] * (len(words) + 1)
    for i, p in enumerate(pattern, 1):
        above, row = row, [i]
        for j, w in enumerate(words, 1):
            row.append(min(above[j - 1] + (p != w), above[j] + 1, row[j - 1] + 1))
    return min(row)


def test_leaks_match_brute_force(spark, make_docs):
    rng = random.Random(5)
    items = [(k, " ".join(rng.choices("a b c d e f".split(), k=rng.randint(1, 14)))) for k in range(40)]
    docs = [(k, " ".join(rng.choices("a b c d e f".split(), k=rng.randint(0, 60)))) for k in range(60)]
    found = {(r["doc_id"], r["item_id"]): r["n_edits"] for r in decontamination.leaked_items(
        make_docs(docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    near = {(i, k): _nearest(item.split(), text.split()) for i, text in docs for k, item in items}
    assert found == {(i, k): d for (i, k), d in near.items() if d <= len(items[k][1].split()) // 5}


def test_quality_rules_on_odd_and_bad_texts(make_docs, odd_rows):
    junk = "\n".join(f"{w}### | {w}$$$" for w in prose(9, 90).split())
    good = [(100 + k, prose(k, 200)) for k in range(40)]
    docs = make_docs([*odd_rows, *good, *((200 + k, junk + str(k)) for k in range(8)), (300, "a b\na b\n\nc a b\na b")])
    trusted = make_docs(good[:20]).select("doc_id")
    found = {r["doc_id"]: r for r in quality_rules.judge_texts(docs, trusted).collect()}
    assert all(found[i]["kept"] for i, _ in good) and not any(found[200 + k]["kept"] for k in range(8))
    assert found[1]["n_words"] == 0 and found[1]["base_failed"]
    row = found[300]
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
        9, 9, 0, 2, 8)
    kept = quality_rules.kept_documents(docs, trusted)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in found.items() if r["kept"]}


@pytest.mark.parametrize("most_bitmaps", [quality_rules.MOST_BITMAPS, 0])
def test_all_trusted_documents_count(spark, monkeypatch, most_bitmaps):
    monkeypatch.setattr(quality_rules, "MOST_BITMAPS", most_bitmaps)
    docs = spark.range(-50, 70_000).selectExpr("nullif(id, 7) as doc_id", "'a' as text")
    trusted = spark.range(-50, 140_000, 3).selectExpr("nullif(id, 10) as doc_id")
    marked = quality_rules._marked(docs, trusted)
    assert marked.count() == 70_050
    found = {r[0] for r in marked.where("trusted").select("doc.doc_id").collect()}
    assert found == {i for i in range(-50, 70_000, 3) if i not in (7, 10)}
    assert quality_rules.gram_counts(marked).first()["trusted"] == len(found)


def test_empty_tables(spark, make_docs):
    docs, items = make_docs([]), spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert repeated_text.remove_repeats(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert decontamination.leaked_items(docs, items).count() == 0
    assert quality_rules.judge_texts(docs, docs.select("doc_id")).count() == 0
