"""Cases in which text operators could lose or wrongly delete text; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import bpe, language, lines, near_duplicates, packing, pages, pii, quality, repeats, secrets

TEXT = "doc_id long, text string"


def _words(draw, n):
    return ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(n)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<main class="content no-sidebar"><p>All of it</p></main>', "All of it"),
        ('<article class="post has-comments"><p>All of it</p></article>', "All of it"),
        ('<article><div id="search-trees"><p>How to search trees</p></div></article>', "How to search trees"),
        ('<article><ul><li class="share">Share</ul><p>After the list</p></article>', "After the list"),
        ('<article><ul><li class="share"><ul><li>a</li></ul><li>An item</ul></article>', "An item"),
        ('<article><p class="ad">Buy<div>A block</div><p>Another</p></article>', "A block Another"),
        ("<article><p>5<!-- -->%<script>x</script>!</p></article>", "5%!"),
        ('<form action="/"><input><article><p>Inside</p></article></form>', "Inside"),
        ('<div class="widget"><main><p>Inside</p></main></div>', "Inside"),
        ('<article><p>Text</p></article><div class="comments"><article class="comment">No</article></div>', "Text"),
        ('<article><p>Text</p><div class="site-footer ad-banner">No</div></article>', "Text"),
    ],
)
def test_articles_stay_whole(html, text):
    assert " ".join(pages.text_blocks(html)) == text


def test_shared_runs_of_a_large_host_go(spark):
    draw = random.Random(3)
    shared = " ".join(_words(draw, 30))
    own = {k: " ".join(_words(draw, 12)) for k in range(3000)}
    html = {k: f"<p>{shared}</p><p>{x}</p>" if k < 5 else f"<p>{x}</p>" for k, x in own.items()}
    rows = [(k, "http://a.org/x", x, "own") for k, x in html.items()]
    rows += [(9000 + k, "http://A.org", html[7], "own") for k in range(4)] + [(9100, None, None, None), (9101, "http://b.org", html[0], None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, _host string")
    got = {r.page_id: r for r in pages.extract_text(table).collect()}
    assert all(got[k].text == x and got[k]._host == "own" for k, x in own.items())
    assert all(got[9000 + k].text == own[7] for k in range(4))  # copies don't erase each other
    assert got[9100].text == "" and got[9101].text == f"{shared} {own[0]}"
    assert pages.extract_text(table.limit(0)).count() == 0


def test_articles_lose_what_the_template_puts_into_them(spark):
    draw = random.Random(5)
    notice, lead, quote = (" ".join(_words(draw, 12)) for _ in range(3))
    own = {k: " ".join(_words(draw, 20)) for k in range(30)}
    html, text = {}, {}
    for k, x in own.items():
        # most articles hold the notice; the lead of the first is a teaser on all pages and in some lists
        begin = f"{lead} " if k < 5 else ""
        end = f" {quote}" if k > 9 else ""
        inside = f"<div>{notice}</div>" if k < 20 else ""
        foot = f"<footer>{notice}</footer>" if k >= 20 else ""
        html[k] = f"<aside>{lead}</aside><article><p>{begin}{x}</p>{inside}<p>{end}</p></article>{foot}"
        text[k] = f"{begin}{x}{end}"
    rows = [(k, "http://a.org/x", x) for k, x in html.items()]
    rows += [(100, "http://b.org", html[0]), (101, "http://a.org", f"<main>{notice}</main>")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == text | {100: f"{lead} {own[0]} {notice}", 101: notice}


def test_lines_of_numbers_stay_and_short_phrases_go(spark):
    draw = random.Random(4)

    def text(k):
        own = " ".join(_words(draw, 40))
        numbers = " ".join(str(draw.randint(0, 10**6)) for _ in range(4))
        return f"Share this\n{own}\n{numbers}\nPosted by {_words(draw, 1)[0]} on our site"

    texts = [text(k) for k in range(60)]
    got = lines.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), TEXT)).collect()
    assert all(r.text == "\n".join(texts[r.doc_id].split("\n")[1:3]) for r in got)


def test_near_duplicates_within_a_family_are_found(spark):
    # pairs that share 82% of their shingles, in a family that shares 78%
    draw = random.Random(5)
    common, rows = _words(draw, 880), []
    for k in range(120):
        pair = _words(draw, 64)
        for side in range(2):
            own = common + pair + _words(draw, 64)
            rows.append((2 * k + side, " ".join(own)))
    sets = [set(zip(*(t.split()[i:] for i in range(5)), strict=False)) for _, t in rows]
    alike = [len(sets[2 * k] & sets[2 * k + 1]) / len(sets[2 * k] | sets[2 * k + 1]) for k in range(120)]
    assert min(alike) > 0.8 > len(sets[0] & sets[2]) / len(sets[0] | sets[2])
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, TEXT)).collect()}
    assert np.mean([got[2 * k] == got[2 * k + 1] for k in range(120)]) >= 0.9
    assert len(set(got.values())) > 60


def test_labels_are_followed_to_the_end(spark):
    # each label is known by the numbers that the one before it made known
    chain = [f"{'abcdefgh'[k]}label" for k in range(7)]
    rows = [f"{chain[0]}: a{i}@b.org" for i in range(8)]
    for k in range(1, 7):
        rows += [f"{chain[k - 1]}: ID{k}0000{i} and {chain[k]}: ID{k}0000{i}" for i in range(5)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(rows)), TEXT)).collect()
    assert all(len(r.spans) == 2 for r in found if r.doc_id >= 8)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with columns named like helpers, nulls, empty, repeated and long texts."""
    draw = random.Random(6)
    long = " ".join(_words(draw, 200_000))
    texts = [None, "", " ", long, "some words of a short text that is kept", *[" ".join(_words(draw, 50))] * 3]
    kind = "doc_id long, text string, lang string, n_chars long, _id string, _found string, _coded string, _dropped string"
    return spark.createDataFrame([(i, t, "en", 1, "own", "own", "own", "own") for i, t in enumerate(texts)], kind)


def test_columns_named_like_helpers_stay(spark, odd):
    import os

    folder = os.environ["TOKENIZER_DIR"]
    model = language.fit(odd)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for run in (
        lines.drop_recurring_lines, near_duplicates.duplicate_classes, secrets.find_secrets, repeats.collapse_runs,
        pii.find_personal_data, lambda d: language.identify_language(d, model), lambda d: quality.judge_quality(d, labels),
        lambda d: bpe.encode(d, os.path.join(folder, bpe.RANKS_FILE)), lambda d: packing.encode(d, os.path.join(folder, packing.TOKENIZER_FILE)),
    ):
        for table in (odd, odd.limit(0)):
            own = run(table).select("doc_id", "_id", "_found", "_coded", "_dropped").collect()
            assert len(own) == table.count() and {tuple(r)[1:] for r in own} <= {("own",) * 4}


def test_pipeline_stages_take_odd_rows(spark, odd, tmp_path):
    bench = spark.createDataFrame([(1, "some words of a short text that is kept"), (2, None)], "item_id long, text string")
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (odd, odd.limit(0)):
        docs = table
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path))
            docs.write.mode("overwrite").parquet(str(tmp_path / name))
            docs = spark.read.parquet(str(tmp_path / name))
            assert "_id" in docs.columns and (name == "tokens" or docs.columns == table.columns)
        assert docs.filter(F.col("doc_id").isin(0, 1, 4)).count() == 0  # no language, or a benchmark's text
    assert docs.count() == 0
