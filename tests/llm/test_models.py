"""Classifiers are right on rows they have not seen; page text leaves out what is not the article."""

import random

import pytest
from pyspark.sql import functions as F

from atelier.llm import html_text, language, quality, samples

SYLLABLES = {"aa": "ka to mi re su".split(), "bb": "schl ung ver zt eit".split(), "cc": "ção lh nh ões ria".split()}


def sentence(rng, name, words):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randrange(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up prose in three languages; label 0 is shouting, tables or repetition."""
    rng, rows = random.Random(4), []
    for i in range(900):
        name = rng.choice(list(SYLLABLES))
        text, good = sentence(rng, name, rng.randrange(20, 300)), rng.random() < 0.7
        if not good:
            text = rng.choice([text.upper().replace(" ", "!! "), text.replace(" ", " | "), (text.split()[0] + " ") * 60])
        rows.append((i, text, name if i % 9 else None, int(good) if i % 7 else None))
    rows += [(900, None, "aa", 1), (901, "", None, 0), (902, "\u2764\ufe0f 12 !!", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")


def test_quality_on_unseen_documents(documents):
    model = quality.fit_quality(documents.where("doc_id % 3 != 0"), "doc_id", "text", "quality")
    scored = documents.select("*", quality.quality_score(F.col("text"), model).alias("score")).where("score between 0 and 1").collect()
    assert len(scored) == 903
    unseen = [r for r in scored if r.doc_id % 3 == 0 and r.quality is not None and r.doc_id < 900]
    assert sum((r.score >= quality.THRESHOLD) == r.quality for r in unseen) / len(unseen) > 0.95


def test_quality_without_labels_is_constant(documents):
    for rows in (documents.limit(0), documents.where("quality = 1")):
        model = quality.fit_quality(rows, "doc_id", "text", "quality")
        assert documents.select(quality.quality_score(F.col("text"), model)).distinct().count() == 1


def test_language_on_unseen_documents(documents):
    model = language.fit_languages(documents.where("doc_id % 3 != 0"), "doc_id", "text", "lang")
    found = {r.doc_id: r for r in documents.select("doc_id", "lang", language.identify(F.col("text"), model).alias("f")).collect()}
    unseen = [r for i, r in found.items() if i % 3 == 0 and r.lang and i < 900]
    assert sum(r.f.language == r.lang for r in unseen) / len(unseen) > 0.97
    assert {found[i].f.language for i in (900, 901, 902)} == {"und"}
    far = documents.select(language.identify(F.lit("漢字仮名交じり文の例"), model).alias("f")).first().f
    assert far.rejected and not found[1].f.rejected
    nothing = language.fit_languages(documents.limit(0), "doc_id", "text", "lang")
    assert documents.select(language.identify(F.col("text"), nothing)["language"]).distinct().collect() == [("und",)]


def test_rare_languages_are_learned(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, "bb" if i % 1000 == 0 else "aa", 30), "bb" if i % 1000 == 0 else "aa") for i in range(5000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit_languages(frame, "doc_id", "text", "lang", at_most=100)
    assert set(model.languages) == {"aa", "bb"}
    assert {model.nearest(text)[0] for _, text, name in rows if name == "bb"} == {"bb"}
    drawn = dict(samples.sample_per_value(frame, "doc_id", "lang", 100, 10).groupBy("lang").count().collect())
    assert drawn["bb"] == 5 and 20 < drawn["aa"] < 100


PAGE = (
    '<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body><nav><a href="/x">Menu item</a></nav>'
    '<!-- <p>no</p> --><div class="ad">Buy many cheap things now please</div><{0}><h1>Title</h1><p>First &amp; <b>bo</b>ld<br>line.<p title="a>b">Second\n part &eacute;</p>'
    '<div class="ad">Buy again</div><p>Third.</p></{0}><section id="comments"><p>Nice article I liked it a lot</p></section><form>Your mail <input></form>'
    "<footer>&copy; Someone with a long name and address</footer>"
)


def test_page_text(spark):
    # Made-up pages: some mark their article, one does not; others are broken or empty.
    pages = [PAGE.format("article")] * 30 + [PAGE.format("div"), None, "", "<p>a < b", "<script>x", "<a title='x", "</div></p>plain"]
    frame = spark.createDataFrame([(i, h) for i, h in enumerate(pages)], "page_id int, html string")
    weights = html_text.learn_weights(frame)
    found = [r[1] for r in sorted(frame.select("page_id", html_text.extract_text(F.col("html"), weights)).collect())]
    assert set(found[:31]) == {"Title First & bold line. Second part é Third."}
    assert found[31:34] == ["", "", "a < b"] and found[34] == "" and found[36] == "plain"
    assert html_text.learn_weights(frame.limit(0)).tags == {}


WRAPPED = {
    "body": PAGE.replace("<body>", '<body class="has-sidebar">'),
    "form": PAGE.replace("<body>", "<body><form>"),
    "div": PAGE.replace("<{0}>", '<div id="social-science"><{0}>').replace("</{0}>", "</{0}></div>"),
}


@pytest.mark.parametrize("wrapper", WRAPPED)
def test_names_of_what_holds_the_article_do_not_empty_it(spark, wrapper):
    # Made-up pages whose article stands inside an element that is named like a part outside it.
    article = "Title First & bold line. Second part é Third."
    wrapped, plain = WRAPPED[wrapper].format("article"), PAGE.format("article")
    for labelled, pages in (([wrapped] * 30, [wrapped, plain]), ([plain] * 30, [wrapped])):
        weights = html_text.learn_weights(spark.createDataFrame(list(enumerate(labelled)), "page_id int, html string"))
        assert [html_text.main_text(page, weights) for page in pages] == [article] * len(pages)
    if wrapper != "div":
        assert html_text.main_text(WRAPPED[wrapper].format("div"), weights) == article


# Made-up articles with parts that must neither end them nor stay in them.
INSIDE = {
    "closed drawing": '<svg class="icon" viewBox="0 0 1 1"/>',
    "drawing": "<svg><title>An icon</title><path d='M0'/></svg>",
    "unclosed drawing": "<svg><path>",
    "custom element": "<select-box></select-box><object-view></object-view>",
    "unclosed choice": "<select><option>One",
    "advert in a paragraph": '<p class="ad">Buy cheap things now',
    "advert in a list": '<ul><li class="promo">Buy cheap things now</ul>',
    "other attributes": '<div data-id="menu" title="my class=ad id=menu">And</div>',
}


@pytest.mark.parametrize("part", INSIDE)
def test_parts_inside_an_article(spark, part):
    page = PAGE.format("article").replace("<p>Third.", f"{INSIDE[part]}<p>Third.")
    weights = html_text.learn_weights(spark.createDataFrame(list(enumerate([PAGE.format("article")] * 30)), "page_id int, html string"))
    expected = "Title First & bold line. Second part é" + " And" * (part == "other attributes") + " Third."
    assert html_text.main_text(page, weights) == html_text.main_text(page, html_text.PageWeights()) == expected


def test_best_run_equals_a_search_over_all_runs():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.choice([-3.0, -1.0, -0.5, 1.0, 2.0]) for _ in range(rng.randrange(12))]
        start, end = html_text.best_run(scores)
        assert sum(scores[start:end]) == max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)), default=0)


def test_long_and_repeated_pages(spark):
    page = PAGE.format("article").replace("<p>Third.", "<p>word</p>" * 50_000 + "<div>word " * 5000 + "<p>Third.")
    frame = spark.createDataFrame([(1, page, "x"), (1, page, "x"), (2, None, None)], "page_id int, html string, text string")
    texts = frame.select("page_id", html_text.extract_text(F.col("html"), html_text.learn_weights(frame)).alias("text")).collect()
    assert sorted(len(r.text.split()) for r in texts) == [0, 55_009, 55_009]
