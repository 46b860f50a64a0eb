"""Every stage of the corpus pipeline, and all of them in a row, on small made-up tables."""

import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, text_key int, row string"
ENGLISH = ["The ferry left the harbour before dawn with forty passengers and two horses on the lower deck.",
           "Her grandmother kept the letters in a tin box under the stairs until the winter of the flood.",
           "Most of the orchard had been planted by monks who never tasted a single apple from it.",
           "Nobody could say which of the three bridges was older, although everyone had an opinion."]
GERMAN = ["Der Bauer brachte am frühen Morgen die Milch ins Dorf und kam erst am Abend wieder zurück.",
          "Niemand wusste, weshalb die Glocke in dieser Nacht dreimal und dann noch einmal geläutet hatte."]
ITEM = "What is the name of the river that runs past the old mill near the northern gate"
PASSAGE = f"He asked me: {ITEM.lower()}, and I did not know what to say to that."


def documents(spark, texts, langs):
    rows = [(i, t, lang, "s", len(t or ""), f"mine {i}", i, "r") for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, DOCS)


def folder(spark, scratch, docs, items):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def ids(df):
    rows = df.collect()
    assert all(r.score == f"mine {r.doc_id}" and r.text_key == r.doc_id and r.row == "r" for r in rows)
    return sorted(r.doc_id for r in rows)


def test_languages(spark):
    texts = [*ENGLISH, *GERMAN, None, "", "12 34 !", "Ещё одна странная ночь прошла в пустом городе"]
    docs = documents(spark, texts, ["en"] * 4 + ["de"] * 2 + [None, "en", "en", None])
    found = pipeline.keep_known_languages(spark, docs, "")
    assert ids(found) == [0, 1, 2, 3, 4, 5] and found.columns == docs.columns
    # Without any known language there is nothing to judge by.
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(pipeline.keep_known_languages(spark, unknown, "")) == list(range(10))


def test_near_duplicates(spark):
    docs = documents(spark, [ENGLISH[0], ENGLISH[1], ENGLISH[0], ENGLISH[0].upper(), ENGLISH[2]], ["en"] * 5)
    assert ids(pipeline.drop_near_duplicates(spark, docs, "")) == [0, 1, 4]


def test_short_benchmark_items_remove_nothing(spark, scratch):
    docs = documents(spark, [ENGLISH[0], PASSAGE, None, ENGLISH[1]], ["en"] * 4)
    path = folder(spark, scratch, docs, [("1", ITEM), ("2", "the"), ("3", "with forty passengers"), ("4", None)])
    assert ids(pipeline.drop_benchmark_text(spark, docs, path)) == [0, 2, 3]


def test_secrets_are_masked_in_place(spark):
    # A password made up for this test.
    docs = documents(spark, ["login password=hunter22x now", ENGLISH[0], None], ["en"] * 3)
    found = pipeline.mask_secrets(spark, docs, "")
    assert ids(found) == [0, 1, 2]
    texts = {r.doc_id: (r.text, r.n_chars) for r in found.collect()}
    assert "hunter22x" not in texts[0][0] and texts[0][1] == len(texts[0][0])
    assert texts[1][0] == ENGLISH[0] and texts[2][0] is None


def test_all_stages(spark, scratch):
    long = " ".join(f"{s[:-1]} {i}." for i in range(12) for s in ENGLISH)
    docs = documents(spark, [*ENGLISH, *GERMAN, ENGLISH[0], PASSAGE, None, long], ["en"] * 4 + ["de"] * 2 + ["en"] * 4)
    found = pipeline.run(spark, folder(spark, scratch, docs, [("1", ITEM), ("2", "the")])).collect()
    lengths = {}
    for r in found:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    assert lengths == {i: count(texts[i]) for i in (0, 1, 2, 3, 4, 5, 9)}


def test_empty_table(spark, scratch):
    assert pipeline.run(spark, folder(spark, scratch, documents(spark, [], []), [])).count() == 0
