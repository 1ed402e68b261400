"""Classifiers on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa

from leadlake.llm import language, quality, toxicity

#: Syllables of three invented languages.
SYLLABLES = {"aa": "ka to mi ra ne so".split(), "bb": "sch ung ver ein lich ach".split(), "cc": "éau oux ière ment que çon".split()}
ODD = [None, "", "12 34 !?", "x"]


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3]))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.choice([3, 30, 900])), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.filter("doc_id % 4 <> 0"))
    odd = spark.createDataFrame([(1000 + i, t, None) for i, t in enumerate(ODD)], docs.schema)
    found = {r.doc_id: (r.language, r.score) for r in language.identify_languages(docs.unionByName(odd), model).collect()}
    assert len(found) == len(rows) + len(ODD)
    assert all(found[i][0] == lang for i, _, lang in rows if i % 4 == 0)
    assert [found[1000 + i][0] for i in range(3)] == ["und"] * 3 and found[1003][0] in SYLLABLES
    assert all(0 <= score <= 1 for _, score in found.values())
    unknown = language.fit_languages(docs.limit(0))
    assert {r.language for r in language.identify_languages(docs, unknown).collect()} == {"und"}


def test_disguised_words_are_restored():
    texts = pa.array(["the idiot went to the moron and the stupid clown"] * 50 + ["tell him that little letters spell books"] * 50)
    restorer = toxicity.Restorer(toxicity.character_counts(texts))
    disguised = ["an 1d10t", "m0r0n", "stuuupid", "c.l.o.w.n", "i d i o t the", "book 12", None, "letter"]
    assert restorer.restore_all(pa.array(disguised)) == ["an idiot", "moron", "stupid", "clown", "idiot the", "book 12", "", "letter"]


def test_rare_languages_are_learned_among_many(spark):
    rng = random.Random(4)
    # Each invented language has letters of its own; the last ones have the fewest texts.
    rows = [(f"l{k:03}", "".join(rng.choices([chr(0x4E00 + 8 * k + i) for i in range(6)], k=40))) for k in range(220) for _ in range(4 if k < 200 else 3)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    names, _ = language.fit_languages(docs).predict(pa.array([text for _, text in rows]))
    assert names == [lang for lang, _ in rows]


def test_spaced_words_of_any_alphabet_are_restored():
    restorer = toxicity.Restorer(toxicity.character_counts(pa.array(["он идиот и дурак", "είναι βλάκας"] * 50)))
    # Disguised words made up for the test, each alone in its text.
    assert restorer.restore_all(pa.array(["и д и о т", "β λ ά κ α ς"])) == ["идиот", "βλάκας"]


def test_disguise_at_word_ends_by_repetition_and_with_spaced_signs():
    texts = ["they hate the idiot and call him an ass", "du bist so blöd", "он идиот и дурак"]
    restorer = toxicity.Restorer(toxicity.character_counts(pa.array(texts * 50)))
    # Disguised words made up for the test.
    disguised = ["a$$", "@$$", "hat3", "idi07", "idiiot", "blööööd", "идииот", "i d ! o t", "1 d i o t", "_1d10t_", "(idi0t!)"]
    assert restorer.restore_all(pa.array(disguised)) == ["ass", "ass", "hate", "idiot", "idiot", "blöd", "идиот", "idiot", "idiot", "_idiot_", "(idiot!)"]
    literal = ["call 455 2019", "1 2 3 4", "$5 + 10", "(call him!)", "$$$"]
    assert restorer.restore_all(pa.array(literal)) == literal


def test_toxic_texts_are_found_plain_and_disguised(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = text(rng, "aa", rng.choice([10, 80])).split()
        toxic = i % 3 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zidiot", "zmoron"])  # made up for the test
        rows.append((i, " ".join(words), "x", int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").filter("doc_id % 4 <> 1"))
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, _, toxic in rows)
    odd = model.score(pa.array([*ODD, "ka to z1d1ot mi"]))
    assert (odd[:4] < 0.5).all() and odd[4] >= 0.5
    blank = toxicity.fit_toxicity(docs.limit(0), docs.limit(0))
    assert (blank.score(pa.array(["zidiot"])) < 0.5).all()


def test_quality_pools_sites_and_leaves_the_document_out(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        junk = i % 4 == 0
        words = text(rng, "aa", 40).split()
        body = " ".join(w + "***" for w in words) if junk else " ".join(words) + "."
        rows.append((i, body, "https://bad.example/x/1" if junk or i % 40 == 1 else f"good{i % 5}.example/a", int(not junk)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    weights = quality.fit_quality(docs, docs.filter("doc_id % 5 <> 0"))
    found = {r.doc_id: r for r in quality.score_quality(docs, weights).collect()}
    assert all((found[i].own_quality >= 0.5) == bool(good) for i, _, _, good in rows)
    assert found[0].site_quality < 0.3 < 0.8 < found[2].site_quality
    odd = spark.createDataFrame([(1, None, None, 0), (None, "", "a", 0), (1, None, None, 0)], docs.schema)
    assert quality.score_quality(odd, weights).filter("quality between 0 and 1").count() == 3
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs, docs.limit(0))).count() == 0


def test_fluent_advertisements_are_told_from_articles(spark):
    """Both have the same letters, lengths and marks; only some of their words differ. All texts are made up."""
    rng = random.Random(6)
    common = [text(rng, "aa", 1) for _ in range(400)]
    selling, telling = ([text(rng, "aa", 1) + "ra" for _ in range(60)] for _ in range(2))
    rows = []
    for i in range(900):
        words = [rng.choice((telling if i % 3 else selling) if rng.random() < 0.15 else common) for _ in range(60)]
        rows.append((i, " ".join(words) + ".", f"site{i % 7}", int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    model = quality.fit_quality(docs, docs.filter("doc_id % 5 <> 0"))
    found = {r.doc_id: r.own_quality for r in quality.score_quality(docs, model).filter("doc_id % 5 = 0").collect()}
    assert sum((found[i] >= 0.5) == bool(good) for i, _, _, good in rows if i in found) >= 0.97 * len(found)


def test_the_sample_is_shared_by_all_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "ALL_TRAINING_TEXTS", 30)
    seen = []
    fit = language.fit_kernel_ridge
    monkeypatch.setattr(language, "fit_kernel_ridge", lambda bits, labels, names: seen.append(len(labels)) or fit(bits, labels, names))
    rng = random.Random(7)
    rows = [(i, text(rng, lang, 3), lang) for i, lang in enumerate(list(SYLLABLES) * 50)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert seen[0] <= 30 * 4 and model.languages == sorted(SYLLABLES)
