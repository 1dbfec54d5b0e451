from __future__ import annotations

import random

import pytest
from made_up_texts import prose
from pyspark.sql import functions as F

import corpus_pipeline
from lakeworks.llm import cotraining, main_text, url_filter

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=/>Home</a></li>
<li><a href=/x>News</a></li></ul></nav><div class="ad">Buy it.</div><article><h1>Head &amp; line {k}</h1><p>{text}</p>
<p>A&nbsp;b <b>bo</b>ld<br>c&lt;d</p><script>if (a<b) x = "</p>";</script><div class="comments"><p>Nice!</p></div>
<p>End.</p></article><footer>&copy; us</footer>"""


def test_articles_come_out_whole(spark):
    pages = spark.createDataFrame([(k, f"u{k}", PAGE.format(k=k, text=prose(k, 60)), 1) for k in range(20)]
                                  + [(90, None, None, 1), (91, "", "", 1), (92, "u", "just words", 1)],
                                  "page_id long, url string, html string, text int")
    found = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    for k in range(20):
        assert found[k]["text"] == f"Head & line {k}\n{prose(k, 60)}\nA b bold c<d\nEnd."
    assert [found[k]["text"] for k in (90, 91, 92)] == ["", "", "just words"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_unnamed_article_is_the_best_stretch(spark):
    weights = main_text.PLAIN_WEIGHTS
    links = "".join(f"<span><a href={k}>go</a></span>" for k in range(30))
    html = f"<body><div>{links}</div><div><p>{prose(1, 50)}</p><p>{prose(2, 50)}</p></div><div>{links}</div>"
    assert main_text.main_text(html, weights) == f"{prose(1, 50)}\n{prose(2, 50)}"


@pytest.mark.parametrize("html", ["<a " * 50_000, "<p class='" * 20_000, "<" * 100_000, "<div>" * 50_000])
def test_broken_markup_takes_linear_time(html):
    main_text.main_text(html, main_text.PLAIN_WEIGHTS)


def test_rules_and_spelling_decide_urls(spark):
    rng = random.Random(2)
    rules = (url_filter.Rule("allow", "good.org/"), url_filter.Rule("block", "bad.org/"),
             url_filter.Rule("allow", "ok.bad.org/x/"))
    plain = [f"https://a.good.org/{prose(k, 2).replace(' ', '/')}" for k in range(150)]
    noisy = [f"https://b.bad.org/?{rng.random()}={rng.random()}&q={rng.random()}" for _ in range(150)]
    noisy = [url.replace("/?", "/p?") for url in noisy]
    unseen = [(1000 + k, url.replace("good.org", "new.net").replace("bad.org", "new.net"))
              for k, url in enumerate([*plain[:20], *noisy[:20]])]
    odd = [(2000, None), (2001, ""), (2002, "no scheme"), (2003, "HTTP://OK.BAD.org/x/Y?z#w"), (2004, "x://evilbad.org/"),
           (2005, "x://bad.org")]
    pages = spark.createDataFrame([*enumerate(plain + noisy), *unseen, *odd], "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages.withColumn("host", F.lit(1)), rules).collect()}
    assert all(found[k]["verdict"] == "allow" for k in range(150))
    assert all(found[k]["verdict"] == "block" for k in range(150, 300))
    right = sum(found[1000 + k]["verdict"] == ("allow" if k < 20 else "block") for k in range(40))
    assert right >= 36 and found[1000]["rule"] is None
    assert (found[2003]["host"], found[2003]["path"], found[2003]["rule"]) == ("ok.bad.org", "/x/Y", "ok.bad.org/x/")
    assert [found[k]["rule"] for k in (2000, 2001, 2002, 2004, 2005)] == [None] * 5
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_a_partly_blocked_suffix_is_judged_by_spelling(spark):
    rules = (url_filter.Rule("allow", "com/"), url_filter.Rule("block", "bad.com/"), url_filter.Rule("block", "net/es/"))
    paths = [prose(k, 2).translate(str.maketrans(" ", "/", ".,")) for k in range(200)]
    urls = [f"https://a.com/{x}" for x in paths] + [f"https://bad.com/{x}?a={k}&b={k * 7919}&c=12345" for k, x in
                                                   enumerate(paths)] + [f"https://a.net/es/{x}?a=1&b={k}&c=999" for k, x in
                                                                        enumerate(paths)]
    unlisted = [f"https://a.{suffix}/{x}" for suffix in ("net", "org") for x in paths[:50]]
    pages = spark.createDataFrame([*enumerate(urls + unlisted)], "page_id long, url string")
    verdicts = [r["verdict"] for r in url_filter.judge_urls(pages, rules).where(f"page_id >= {len(urls)}").collect()]
    assert verdicts.count("allow") >= 95


def test_both_views_learn_quality(spark, make_docs, odd_rows):
    rng = random.Random(4)

    def text(k):
        good = k % 3 > 0
        return prose(k, 60) if good else " ".join(f"{w}##" if rng.random() < 0.5 else w for w in prose(k, 60).split())

    docs = make_docs([*odd_rows, *((100 + k, text(k)) for k in range(360))])
    labels = spark.createDataFrame([(100 + k, int(k % 3 > 0), 0) for k in range(240)],
                                   "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["kept"] for r in cotraining.score_documents(docs, labels).collect()}
    assert len(found) == 360 + len(odd_rows)
    assert sum(found[100 + k] == (k % 3 > 0) for k in range(240, 360)) >= 114
    one_kind = cotraining.score_documents(docs, labels.where("quality = 1"))
    assert one_kind.where("kept").count() == len(found)


def test_all_unlabelled_documents_are_in_the_pool(spark, make_docs):
    docs = make_docs([(k, "a") for k in range(40)]).select("doc_id", "text")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(8)], "doc_id long, quality int, toxic int")
    parts = [r["part"] for r in cotraining.with_parts(docs, cotraining.pick_labelled(docs, labels, 5)).collect()]
    assert (parts.count(cotraining.POOL), len(parts)) == (32, 37)


def test_one_row_of_every_group_stays(spark, make_docs):
    a, b, c = (prose(k, 80) for k in range(3))
    docs = make_docs([(3, a), (3, a), (None, b), (9, b), (5, b), (5, b), (None, c), (None, c)])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(3, a), (5, b), (None, c)} and left.count() == 3


def test_pipeline_stages_keep_columns_and_clean_documents(spark, make_docs, odd_rows, tmp_path):
    leak = prose(77, 40)
    clean = [(100 + k, prose(k, 150)) for k in range(30)]
    rows = [*clean, (200, clean[3][1]), (201, clean[4][1] + " end"), (202, prose(50, 90) + "\n" + leak), *odd_rows[:6]]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, 1, 0) for i, _ in clean], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), after.schema)
    left = {r["doc_id"] for r in docs.collect()}
    assert {i for i, _ in clean} <= left and not {200, 201, 202} & left
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == left
