import math
import os
import random
from collections import Counter
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablekit.llm import jobs, language, main_text, mixing, toxicity, word_model


def tokens(text):
    return (text or "").encode().lower().split() + [b""]


def test_word_model_counts_exactly_and_beats_single_words(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    held_out = jobs.fold_of(F.col("doc_id"), 10) == 0
    model, counts = word_model.fit(spark, docs.where(~held_out))
    texts = {r["doc_id"]: (r["text"], r["h"]) for r in docs.withColumn("h", held_out).collect()}
    known = Counter(w for text, out in texts.values() if not out for w in tokens(text))
    total, distinct = sum(known.values()), len(known)
    better = 0.0
    for r in word_model.score(spark, docs, model, counts).collect():
        words = tokens(texts[r["doc_id"]][0])
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in known for w in words))
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base)
        better += (r["score"] - r["base_score"]) * texts[r["doc_id"]][1]
    assert better > 0


def test_word_model_probabilities_add_up_to_one(spark, documents):
    text = "the cat saw the dog and the dog saw a bird " * 30
    model, words = word_model.fit(spark, documents([(i, text, "en", "a") for i in range(5)]))
    words, pairs = words.toPandas(), model.pairs.toPandas()
    assert len(words) == model.distinct
    assert words["unigram"].sum() + model.unseen == pytest.approx(1)
    for word, seen, backoff in zip(words["word"], words["n"], words["backoff"]):
        after = pairs[pairs["context"] == word]
        direct = (after["n"] - model.discount * after["tables"]).sum() / (1 + seen)
        assert direct + backoff == pytest.approx(1)


def test_word_model_scores_equal_the_sum_over_single_tokens(spark, tiny, monkeypatch):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    held_out = jobs.fold_of(F.col("doc_id"), 10) == 0
    for numbered in (word_model.NUMBERED_WORDS, 50):
        monkeypatch.setattr(word_model, "NUMBERED_WORDS", numbered)
        model, words = word_model.fit(spark, docs.where(~held_out))
        assert len(model.common) <= numbered
        pairs = {(r["context"], r["word"]): r["n"] - model.discount * r["tables"] for r in model.pairs.collect()}
        words = {r["word"]: r for r in words.collect()}
        found = {r["doc_id"]: r["score"] for r in word_model.score(spark, docs, model, spark.createDataFrame(list(words.values()))).collect()}
        for doc_id, text in docs.where(held_out).collect():
            total = 0.0
            for _, _, context, word in word_model.successions(pa.array([text], pa.string()), model.common):
                for c, w in zip(context.tolist(), word.tolist()):
                    seen, backoff = (words[c]["n"], words[c]["backoff"]) if c in words else (0, 1.0)
                    unigram = words[w]["unigram"] if w in words else model.unseen
                    total += math.log10(pairs.get((c, w), 0.0) / (1 + seen) + backoff * unigram)
            assert found[doc_id] == pytest.approx(total, rel=1e-5)


def test_word_model_keeps_every_pair(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    # Two rare words, made up for the test, in many more common ones.
    docs = docs.unionAll(spark.createDataFrame([(-1, "zorgling blimpf")], docs.schema))
    model, words = word_model.fit(spark, docs)
    seen = Counter(p for r in docs.collect() for t in [tokens(r["text"])] for p in zip([b"", *t], t))
    assert sorted(seen.values()) == sorted(r["n"] for r in model.pairs.select("n").collect())
    new = spark.createDataFrame([(1, "zorgling blimpf"), (2, "blimpf zorgling")], docs.schema)
    scores = {r["doc_id"]: r["score"] for r in word_model.score(spark, new, model, words).collect()}
    assert scores[1] > scores[2] + 2


def test_word_model_stores_a_pair_in_few_bytes(spark, documents):
    # Random words, made up for the test.
    draw = random.Random(3)
    docs = documents([(i, " ".join(f"w{draw.randrange(3_000)}" for _ in range(1_000)), "en", "a") for i in range(300)])
    model, _ = word_model.fit(spark, docs)
    stored = sum(os.path.getsize(urlparse(f).path) for f in model.pairs.inputFiles())
    assert stored < 1.5 * model.pairs.count()


def test_word_model_of_odd_and_empty_tables(spark, odd_documents):
    model, counts = word_model.fit(spark, odd_documents)
    rows = word_model.score(spark, odd_documents, model, counts).collect()
    assert len(rows) == odd_documents.count() and all(r["score"] < 0 for r in rows)
    repeated = [(r["n_tokens"], r["score"]) for r in rows if r["doc_id"] == 7]
    assert len(repeated) == 2 and repeated[0] == pytest.approx(repeated[1]) and repeated[0][0] == 8
    model, counts = word_model.fit(spark, odd_documents.limit(0))
    rows = word_model.score(spark, odd_documents, model, counts).collect()
    assert len(rows) == odd_documents.count() and all(r["n_known"] == 0 for r in rows)


def test_mix_reaches_targets_and_agrees_on_rerun(spark, documents):
    docs = documents([(i, "w " * (1 + i * 7 % 50), "en", f"s{i % 4}" if i % 9 else None) for i in range(900)])
    mixed = mixing.mix(spark, docs).toPandas()
    assert len(mixed) == 900 and mixed["copies"].max() <= 2
    by = mixed.assign(taken=mixed["copies"] * mixed["size"]).groupby("source", dropna=False)
    sums = by.agg({"taken": "sum", "target": "max", "source_size": "max", "size": "sum"})
    assert (sums["source_size"] == sums["size"]).all()
    assert sums["target"].sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert (sums["target"] <= 2 * sums["size"] + 1e-6).all()
    assert ((sums["taken"] - sums["target"]).abs() <= 0.01 * sums["target"]).all()
    again = mixing.mix(spark, docs.repartition(7)).toPandas()
    assert mixed.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()


def test_sources_weigh_five_two_and_one_by_code_point(spark, documents):
    names = ["é", "b", None, "B"]
    docs = documents([(i, "one two three", "en", names[i % 4]) for i in range(2_000)])
    targets = {r["source"]: r["target"] for r in mixing.mix(spark, docs, share=0.5).select("source", "target").distinct().collect()}
    # The fourth source has the first weight again.
    assert targets == {name: pytest.approx(3_000 * w / 13) for name, w in (("B", 5), ("b", 2), ("é", 1), (None, 5))}


def test_mix_prefers_better_documents(spark, documents):
    docs = documents([(i, "one two three", "en", "abc"[i % 3]) for i in range(3_000)])
    quality = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(0.5).alias("quality"))
    mixed = mixing.mix(spark, docs, quality, share=0.5, most=1.0)
    taken = {r["good"]: r["n"] for r in mixed.groupBy((F.col("doc_id") % 2 == 0).alias("good")).agg(F.sum("copies").alias("n")).collect()}
    assert taken[True] > 1.5 * taken[False]


def test_mix_of_odd_and_empty_tables(spark, odd_documents):
    assert mixing.mix(spark, odd_documents).count() == odd_documents.count()
    assert mixing.mix(spark, odd_documents.limit(0)).count() == 0


# Insults and prose below are made up for the tests.
def test_lexicon_is_learnt_and_finds_disguised_words(spark, documents):
    draw = random.Random(1)
    prose = lambda: " ".join(f"plain{draw.randrange(400)}" for _ in range(12))
    rows = [(i, prose(), "en", "a") for i in range(200)]
    rows += [(i, prose() + (" you zorgling" if i % 2 else " what a blimpf"), "en", "a") for i in range(200, 280)]
    docs = documents(rows)
    labels = docs.select("doc_id", (F.col("doc_id") >= 200).cast("int").alias("toxic"))
    lexicon = toxicity.fit(spark, docs, labels)
    new = documents([(1, "plain1 plain2 this fine day", "en", "a"), (2, "ZORGL1NG!", "en", "a"), (3, "you bІimpf", "en", "a"), (4, None, None, None), (5, "", "", "")])
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.score(new.withColumn("toxicity", F.lit("x")), lexicon).collect()}
    assert scores[2] >= 0.7 and scores[3] >= 0.7
    assert scores[1] == scores[4] == scores[5] == 0
    assert toxicity.fit(spark, docs, labels.limit(0)).weights == {}


def test_exceptions_take_a_match_back():
    lexicon = toxicity.Lexicon({" trash ": 5.0}, {" trash can ": 5.0}, 0.1)
    density = lambda text: toxicity.density(toxicity.fold(text), lexicon.automaton())
    for between in (" ", ", ", "\n", "  ", " - "):
        assert density(f"put it in the trash{between}can please") == 0
    assert density("you are trash") > 0


def test_language_of_held_out_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    held_out = jobs.fold_of(F.col("doc_id"), 4) == 2
    found = language.identify(docs.where(held_out), language.fit(spark, docs.where(~held_out)))
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()


def test_long_texts_of_a_language_left_out_are_rejected(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    model = language.fit(spark, docs.where("lang <> 'de'"))
    found = language.identify(docs.where("length(text) > 1000"), model).groupBy((F.col("lang") == "de").alias("new"))
    share = {r["new"]: r["s"] for r in found.agg(F.avg(F.col("rejected").cast("int")).alias("s")).collect()}
    assert share[True] > 0.9 and share[False] < 0.01


def test_order_of_rows_does_not_change_the_languages_learnt(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    one, other = language.fit(spark, docs), language.fit(spark, docs.repartition(7, "text"))
    assert one.languages == other.languages and (one.points == other.points).all() and (one.bounds == other.bounds).all()


def test_language_of_odd_and_empty_tables(spark, odd_documents):
    model = language.fit(spark, odd_documents)
    found = {r["doc_id"]: r for r in language.identify(odd_documents.withColumn("score", F.lit(1)), model).collect()}
    assert {i for i in found if found[i]["lang_pred"] == "und"} == {1, 2, 3}
    nothing = language.fit(spark, odd_documents.limit(0))
    assert {r["lang_pred"] for r in language.identify(odd_documents, nothing).collect()} == {"und"}


PAGE = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body class="has-sidebar">
<div id="nav"><a href="/">Home</a> <a href="/b">More of this</a></div><div class="cookie-notice">We use cookies</div>
<div class="post"><h1>A  title &amp; more</h1><p>First <b>long</b> paragraph with enough words to count as text.
<p>Second paragraph, <a href="x">with a link</a>, which goes on for quite some time as well.<ul><li>one<li>two</ul></div>
<div class="comments"><p>Great article, thank you very much for writing all this down for us!</p></div>
<footer>&copy; Someone</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE).split("\n") == [
        "A title & more",
        "First long paragraph with enough words to count as text.",
        "Second paragraph, with a link, which goes on for quite some time as well.",
        "one",
        "two",
    ]


def test_names_that_only_contain_a_furniture_word_keep_their_text():
    said = "This sentence was made up for the test and is long enough to count as text. " * 4
    for wrapper in ('div class="content has-sidebar"', 'main class="no-sidebar"', 'div class="header"'):
        page = f"""<body><{wrapper}><h2 id="the-search-for-life">The search</h2><p>{said}</p><p>{said}</p>
        <section id="related-work"><p>Others {said}</p></section></{wrapper.split()[0]}>
        <div class="related-links"><a href="/a">Read this too</a></div>
        <div id="comments" class="comments-area"><p>Reader {said * 20}</p></div></body>"""
        found = main_text.main_text(page)
        assert found.startswith("The search\nThis") and "Others" in found
        assert "Read this" not in found and "Reader" not in found


def test_article_in_sections_stays_whole_beside_links():
    sections = "".join(f"<section>{f'<p>part{i} {'word ' * 120}</p>' * 5}</section>" for i in range(3))
    for tag in ("article", "div"):
        page = f"""<body><div><a href="/">Home</a><a href="/b">More</a></div><{tag}><h1>Title</h1><a href="/me">Author</a>
        {sections}<p>See <a href="/c">another article about this</a></p></{tag}></body>"""
        lines = main_text.main_text(page).split("\n")
        assert [line.split()[0] for line in lines] == ["Title"] + [f"part{i}" for i in range(3) for _ in range(5)]


# The pages below are made up for the tests.
def test_forms_around_the_page_keep_it_and_lose_their_controls():
    said = "This sentence is long enough to count as text. " * 4
    page = f"""<body><form action=/post><input name=q><label>Find</label><article><h1>Title</h1><p>{said}</p>
    <p>{said}</p></article></form><form><p>Subscribe to letters</p><button>Send</button></form></body>"""
    assert main_text.main_text(page).split("\n") == ["Title", said.strip(), said.strip()]


@pytest.mark.parametrize(
    "attributes",
    [
        'data-title="The hidden life"', "title=don't", 'class="a""', "title='display: none'", "href=/a/", 'alt="a > b"',
        "/", 'title="never closed',
    ],
)
def test_attributes_do_not_lose_text(attributes):
    assert main_text.main_text(f"<body><div {attributes}><p>One text.</p></div><p>Two texts.</p></body>") == "One text.\nTwo texts."


@pytest.mark.parametrize("attributes", ["hidden", 'HIDDEN=""', "aria-hidden=true", 'style="color: red; display:none"'])
def test_hidden_parts_are_left_out(attributes):
    assert main_text.main_text(f"<body><p>One text.</p><div {attributes}><p>Two texts.</p></div></body>") == "One text."


@pytest.mark.parametrize(
    "element",
    ["<br>", " <svg><title>x</title><path d=''/></svg>", " <svg/>", " <script>x < 1</script>", " <button>Copy</button>", "<br/> <img src=a>"],
)
def test_elements_in_a_line_do_not_split_it(element):
    assert main_text.main_text(f"<body><p>One sentence{element}goes on.</p><p>Next.</p></body>") == "One sentence goes on.\nNext."


def test_header_of_an_article_holds_its_title():
    said = "This sentence is long enough to count as text. " * 4
    page = f"<body><header>Site</header><article><header><h1>Title</h1></header><p>{said}</p><p>{said}</p></article></body>"
    assert main_text.main_text(page).split("\n") == ["Title", said.strip(), said.strip()]


def test_main_text_keeps_rows_and_columns(spark):
    rows = [(1, "<p>one", "x"), (1, "<p>one", "x"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    assert sorted(r["text"] for r in main_text.extract(pages).collect()) == ["", "one", "one"]
    assert main_text.extract(pages.limit(0)).count() == 0


def test_main_text_of_odd_pages(spark):
    deep = "<div>" * 5_000 + "deep text" + "</div>" * 5_000
    pages = [(1, None), (2, ""), (3, "no markup at all"), (4, "<p"), (5, deep), (6, "<div><p>open"), (7, "</p></div>text")]
    rows = main_text.extract(spark.createDataFrame(pages, "page_id int, html string")).collect()
    assert [r["text"] for r in rows] == ["", "", "no markup at all", "", "deep text", "open", "text"]
