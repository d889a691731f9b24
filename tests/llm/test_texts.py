"""Scores, extraction, filters, decontamination and mixing on small tables with odd rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import (
    corpus_runs,
    decontamination,
    html_text,
    language_id,
    line_dedup,
    lm_scoring,
    simhash_dedup,
    source_mixing,
    toxicity,
    url_filter,
)

DOCS = "doc_id long, text string, lang string, source string, copy int, order int"


def _docs(spark, texts, lang=None, source=None):
    rows = [(i, t, lang, source, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_page_text():
    page = (
        "<html><head><title>T</title></head><body class='x'><nav><a href=/>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; line</h1>"
        "<p><b>First  part<br>goes\n on<p>Second&nbsp;one<script>var t='</p>'</script></article>"
        "<section id=comments><p>Nice!</p></section><footer>(c)</footer></body></html>"
    )
    assert html_text.main_text(page) == "Head & line\nFirst part goes on\nSecond one"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain text")] == ["", "", "", "plain text"]
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_page_text_of_sections_with_unequal_density():
    long, short = ("".join(f"<p>{c * n}</p>" for c in "abcde") for n in (400, 200))
    menu = "<ul><li><a href=/1>One</a></li><li><a href=/2>Two</a></li></ul>"
    page = f"<body><div>{menu}</div><main>Intro<section>{long}</section><section>{short}</section></main></body>"
    want = ["Intro", *(c * 400 for c in "abcde"), *(c * 200 for c in "abcde")]
    assert html_text.main_text(page).split("\n") == want


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'>{}</div>",
        "<div class='has-sidebar'>{}</div>",
        "<div class='sidebar'>{}</div>",
        "<div class='layout no-comments'><p>Text of the page</p></div>",
    ],
)
def test_page_text_in_wrappers_named_after_other_parts(page):
    article = (
        "<article class='post no-comments'><p>Text of the page</p><div id=comments class=comment-list>"
        "<article><p>Nice!</p></article></div></article><div class='site-footer'>(c)</div>"
    )
    assert html_text.main_text(f"<body>{page.format(article)}</body>") == "Text of the page"


COMMENT = "<article class='comment'><p>A long reader comment that says more than the page.</p></article>"
STORY = "<p>First paragraph of the story, long enough.</p><p>Short.</p><p>Third paragraph of the story, as long.</p>"
STORY_TEXT = "First paragraph of the story, long enough.\nShort.\nThird paragraph of the story, as long."


@pytest.mark.parametrize(
    "page, want",
    [
        (f"<article><p>Short article.</p></article><div id='comments'>{COMMENT * 4}</div>", "Short article."),
        (f"<article><p>Short article.</p></article>{COMMENT * 4}", "Short article."),
        (f"<div class='sidebar'>{'<article><p>Another story to read next</p></article>' * 3}</div><article>{STORY}</article>", STORY_TEXT),
        (f"<div>Welcome guest, sign in to continue</div><div>{STORY}</div><div>(c) 2020 Paper</div>", STORY_TEXT),
        (f"<div>Welcome guest, sign in</div>{STORY}<div>(c) 2020 Paper</div>", STORY_TEXT),
        (f"<div>Welcome</div><main><div><div>{STORY}</div></div><div>{STORY}</div></main><div>(c)</div>", f"{STORY_TEXT}\n{STORY_TEXT}"),
    ],
)
def test_page_text_beside_comments_sidebars_and_notices(page, want):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == want


def test_page_table_with_odd_rows(spark):
    rows = [(1, None, None, "x", 1), (1, None, None, "x", 1), (2, "u", "<p>" + "word " * 200_000, "y", 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = html_text.extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r["page_id"], r["n_chars"]) for r in got.collect()) == [(1, 0), (1, 0), (2, 999_999)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_urls(spark):
    urls = {
        "http://www.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://example.com/fr": ("example.com", "/fr", "com/", "allow"),
        "https://b.net/es/2#top": ("b.net", "/es/2", "net/es/", "block"),
        "https://big-bets.org": ("big-bets.org", "", None, "block"),
        "https://b.org/": ("b.org", "/", None, "allow"),
        "https://ads-1.b.org/x": ("ads-1.b.org", "/x", None, "block"),
        "https://reads.org/x": ("reads.org", "/x", None, "allow"),
        "no address": ("", "", None, "allow"),
    }
    rows = [*enumerate(urls), (99, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    listed = F.col("host").rlike(corpus_runs.UNWANTED_HOST)
    got = url_filter.judge_urls(pages, corpus_runs.URL_RULES, listed).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        **dict(enumerate(urls.values())), 99: ("", "", None, "allow"),
    }


def test_cascade_is_exact_for_all_its_keys(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys)
    assert len(cascade) > 1
    assert keys.where(url_filter.is_listed(F.col("key"), cascade) != F.col("listed")).count() == 0


def test_a_cascade_beyond_its_limit_is_refused(spark, monkeypatch):
    """The limit holds for all filters together: the first alone would fit."""
    keys = spark.range(5000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 2 == 0).alias("listed"))
    sizes = [one.words.nbytes for one in url_filter.build_cascade(keys)]
    monkeypatch.setattr(url_filter, "MAX_CASCADE_BYTES", sum(sizes))
    assert len(url_filter.build_cascade(keys)) == len(sizes)
    monkeypatch.setattr(url_filter, "MAX_CASCADE_BYTES", max(sizes) + 1)
    with pytest.raises(ValueError, match="cascade"):
        url_filter.build_cascade(keys)


def test_language_model_scores(spark):
    texts = ["a b a b a b"] * 30 + ["A c", None, "", "new words"]
    docs = _docs(spark, texts)
    training = F.col("doc_id") < 31
    got = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, training).collect()}
    counts = Counter(t for x in texts[:31] for t in [*x.lower().split(), ""])
    n, v = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens)
        r = got[i]
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert r["train_tokens"] == n and r["base_score"] == pytest.approx(base, abs=1e-9)
    assert got[0]["score"] > got[0]["base_score"] + 1
    assert got[33]["score"] < 0


@pytest.mark.parametrize("chars_per_group", [6_000_000, 40])
def test_language_model_knows_every_pair_seen_in_training(spark, monkeypatch, chars_per_group):
    monkeypatch.setattr(lm_scoring, "CHARS_PER_GROUP", chars_per_group)
    texts = ["a b a c", "b a once only", "a b b a d", "once only", "d unseen only", "only once"]
    docs = _docs(spark, texts)
    got = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, F.col("doc_id") < 3).collect()}
    paths = [["", *text.split(), ""] for text in texts]
    words = Counter(word for path in paths[:3] for word in path[1:])
    pairs = Counter(pair for path in paths[:3] for pair in zip(path, path[1:]))

    def probability(first, second):
        own = max(words[second], 1) / (sum(words.values()) + 1)
        return (pairs[first, second] + lm_scoring.PRIOR * own) / (words[first] + lm_scoring.PRIOR)

    for first in ("", "b", "never seen"):
        assert sum(probability(first, w) for w in [*words, "unseen"]) == pytest.approx(1)
    for i, path in enumerate(paths):
        want = sum(math.log10(probability(*pair)) for pair in zip(path, path[1:]))
        assert got[i] == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_benchmark_items_in_documents(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", broadcast)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast)
    item = " ".join(f"q{i}" for i in range(60))
    changed = item.replace("q30", "other")
    texts = [f"before {item.upper()} after", f"x y\n{changed}", "clean text of more than five words", item[:80], None, "", item]
    items = [(1, item), (2, "too short"), (3, None), (4, " ".join(f"z{i}" for i in range(20)))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = _docs(spark, texts)
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    got = {(r["doc_id"], r["item_id"]): (r["start_word"], round(r["similarity"], 3)) for r in found}
    assert got == {(0, 1): (1, 1.0), (1, 1): (2, round(51 / 61, 3)), (6, 1): (0, 1.0)}
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4, 5]


@pytest.mark.parametrize("broadcast", [source_mixing.MAX_BROADCAST_NUMBERS, 0])
def test_sources_reach_their_weights(spark, monkeypatch, broadcast):
    monkeypatch.setattr(source_mixing, "MAX_BROADCAST_NUMBERS", broadcast)
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") < 4000, "big").when(F.col("id") < 5500, "small").alias("source"),
        F.lit(1).alias("copy"), F.lit(2).alias("order"),
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)], "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights, seed=5)
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, want in (("big", 1500), ("small", 3000), (None, 1500)):
        assert abs(counts[source] - want) < 5 * want**0.5
    copies = mixed.where("source = 'small'").groupBy("doc_id").count().groupBy("count").count().collect()
    twice = {r["count"]: r[1] for r in copies}[2]
    assert abs(twice - 1500 * 2**2 / 2 * math.exp(-2)) < 100
    assert mixed.collect() == source_mixing.mix_sources(docs, weights, seed=5).collect()


def test_label_model_finds_reliable_voters():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.2
    hit = np.array([0.9, 0.8, 0.7, 0.3])
    miss = np.array([0.02, 0.05, 0.02, 0.3])
    bits = rng.random((len(truth), 4)) < np.where(truth[:, None], hit, miss)
    votes, n = np.unique(bits @ (1 << np.arange(4)), return_counts=True)
    model = toxicity.fit_labels(votes, np.full(len(votes), -1), n.astype(float), 4)
    assert np.allclose(model.accuracy[1], hit, atol=0.08)
    assert model.posterior[0b0111] > 0.95 and model.posterior[0] < 0.05


def test_learned_scores_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = corpus_runs.document_languages(spark, folder).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = corpus_runs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_unknown_languages_are_rejected(spark, data_root):
    """Long texts in an unseen alphabet or with other letter sequences go, short known ones stay."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_languages(docs, ~held_out)
    texts = docs.where(held_out & (F.length("text") >= 8)).select("doc_id", F.lower("text").alias("text"))
    latin, other = "abcdefghijklmnopqrstuvwxyz", "qwkzxjvyuhgbfpmcldrsntioae"
    cyrillic = "абвгдежзийклмнопрстуфхцчшщ"

    def rejected(rows):
        found = language_id.identify_languages(rows, model)
        return found.agg(F.avg(F.col("rejected").cast("int"))).first()[0]

    assert rejected(texts) < 0.002
    assert rejected(texts.withColumn("text", F.substring("text", 1, 40))) < 0.01
    long = texts.where("length(text) > 400 and size(array_distinct(split(text, ' '))) > 60")
    for letters in (other, cyrillic):
        assert rejected(long.withColumn("text", F.translate("text", latin, letters))) > 0.99
    sentence = "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему."
    assert rejected(_docs(spark, [sentence])) == 1


def test_without_labels_no_language_is_rejected(spark):
    docs = _docs(spark, ["Some text", "123", None])
    kept = language_id.in_known_language(docs, language_id.fit_languages(docs, F.lit(True)))
    assert [r["text"] for r in kept.collect()] == ["Some text"]


@pytest.mark.parametrize("texts", [[], [None, "", " ", "1 2 3", "x"]])
def test_tables_without_usable_text(spark, texts):
    """No rows, or only null, blank and single-word texts: every row comes back, nothing fails."""
    docs = _docs(spark, texts)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    every = F.lit(True)
    results = [
        simhash_dedup.near_duplicates(docs),
        line_dedup.without_repeated_passages(docs),
        lm_scoring.score_texts(docs, every),
        decontamination.without_benchmark(docs, benchmark),
        language_id.identify_languages(docs, language_id.fit_languages(docs, every)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, every)),
    ]
    assert [r.count() for r in results] == [len(texts)] * len(results)
    mixed = source_mixing.mix_sources(docs, source_mixing.equal_weights(docs))
    assert mixed.columns == docs.columns and {r["text"] for r in mixed.collect()} <= set(texts)


def test_pipeline(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0.5 * docs.count()
