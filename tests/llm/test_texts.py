"""Language model, toxicity, lines, quotes, mixing, packing and token files on small tables.

All texts, chat turns and disguised words in here are made up for the tests.
"""

import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txflow.llm import charmodel, token_files, wordmodel
from txflow.llm.common import stored
from txflow.llm.lines import drop_boilerplate_lines
from txflow.llm.mixing import mix_to_targets
from txflow.llm.packing import best_fit, pack_documents
from txflow.llm.quality import score_quality
from txflow.llm.queries import packing_rows
from txflow.llm.quotes import reply_threads
from txflow.llm.toxicity import document_words, restore, score_toxicity

WORDS = "river stone garden winter letter morning window silver market table water paper simple family travel".split()


def sentence(rng, n=30):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def test_character_model_is_a_distribution(spark):
    rng = random.Random(1)
    model = charmodel.train(spark.createDataFrame([(sentence(rng),) for _ in range(50)] + [(None,), ("",)], "text string"))
    sums = np.exp(model.log_prob.astype(float)).reshape(-1, charmodel.SYMBOLS).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-4)
    (good, bad, none), sizes = model.text_scores(["river stone", "xq#zv 99kk!", None])
    assert good > bad and none == 0 and sizes.tolist() == [11, 11, 0]
    assert len(charmodel.train(spark.createDataFrame([], "text string")).log_prob) == charmodel.SYMBOLS**charmodel.ORDER


def test_quality_separates_noise_and_keeps_columns(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng), "en" if i % 2 else None, 1.0) for i in range(200)]
    rows += [(1000 + i, "".join(rng.choice("#%&XQ0 ") for _ in range(200)), "en", 1.0) for i in range(20)]
    rows += [(2000, None, "en", 1.0), (2001, "", None, 1.0), (None, sentence(rng), "xx", 1.0), (5, sentence(rng), "en", 1.0), (3000, "river stone " * 20000, "en", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, `limit` double")
    trusted = spark.createDataFrame([(i,) for i in range(150)], "doc_id long")
    out = score_quality(docs, trusted)
    assert Counter(out.columns) == Counter(["doc_id", "text", "lang", "perplexity", "limit", "accepted"])
    found = {r["doc_id"]: r["accepted"] for r in out.collect()}
    assert out.count() == len(rows)
    assert sum(found[i] for i in range(200)) >= 197 and not any(found[1000 + i] for i in range(20))
    assert not found[2000] and not found[2001] and found[None]
    assert score_quality(docs.limit(0), trusted).count() == 0
    assert score_quality(docs, trusted.limit(0)).where("accepted").count() == len(rows) - 2


def test_texts_that_repeat_one_word_are_rejected(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(3, 8))) for _ in range(400)]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(60)), "en") for i in range(300)]
    rows += [(1000 + i, " ".join([rng.choice(vocabulary)] * 60), "en") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = score_quality(docs, spark.createDataFrame([(i,) for i in range(200)], "doc_id long")).where("accepted")
    ids = {r["doc_id"] for r in found.collect()}
    assert len([i for i in ids if i < 1000]) >= 295 and not [i for i in ids if i >= 1000]


def test_word_model_is_a_distribution(spark):
    rng = random.Random(13)
    model = wordmodel.train(spark.createDataFrame([(" ".join(rng.choice("abc") for _ in range(9)),) for _ in range(40)], "text string"))
    texts = spark.createDataFrame([(0, "a b"), *((i, f"a b {w}") for i, w in enumerate("abc", 1)), (9, "a b a"), (9, "a b a")], "key long, text string")
    found = {r["key"]: r for r in wordmodel.text_scores(texts, model).collect()}
    assert found[9]["total"] == pytest.approx(found[1]["total"]) and found[9]["size"] == 3
    ends = sum(math.exp(found[k]["total"]) for k in range(4))
    assert 0 < ends < 1


def test_rare_language_has_its_own_limit(spark):
    rng = random.Random(14)
    rows = [(i, sentence(rng, 12), "en") for i in range(3000)]
    rows += [(10_011 + i, " ".join("".join(rng.choice("абвгдежзиклмнопрст") for _ in range(6)) for _ in range(30)), "xx") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = score_quality(docs, docs.select("doc_id"))
    limits = {r["lang"]: r["limit"] for r in out.select("lang", "limit").distinct().collect()}
    assert limits["xx"] > 1.5 * limits["en"]
    assert out.where("lang = 'xx' AND accepted").count() >= 9


def test_disguised_words_are_restored(spark):
    model = charmodel.train(spark.createDataFrame([(" ".join(WORDS),)] * 20, "text string"))
    for disguised, word in [("r1v3r", "river"), ("s.t.o.n.e", "stone"), ("gaaaarden", "garden"), ("m@rk3t", "market"), ("$ilver", "silver"), ("le-tter", "letter")]:
        assert restore(disguised, model) == word
    assert "water" in document_words("cold w a t e r here")
    assert document_words(None) == set()


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        text = sentence(rng, 40)
        if toxic:
            text += " you " + (rng.choice(["grumbel", "snorfle"]) if i < 500 else rng.choice(["gr umbel".replace(" ", ""), "sn0rfl3", "gruuumbel", "s n o r f l e"]))
        rows.append((i, text, 0.5))
        if i < 500:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, 0.5), (901, "", 0.5)], "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels + [(3, None), (None, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, marks).collect()}
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(500, 600))
    assert found[900] < 0.3 and found[901] < 0.3
    assert {r["score"] for r in score_toxicity(docs, marks.where("toxic = 0")).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), marks).count() == 0


def test_boilerplate_lines_by_site(spark):
    rows = [(i, "a.example", f"own {i}\nRead more \n\nread more\ntail {i}", "x") for i in range(20)]
    rows += [(100 + i, "b.example", f"Read more\nbody {i}" if i < 4 else f"body {i}", "x") for i in range(200)]
    rows += [(900, None, "read more\nbody", "x"), (901, "a.example", None, "x"), (902, "a.example", "", "x"), (903, "a.example", "READ MORE", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, line string")
    docs = docs.withColumns({c: docs["line"] for c in ("_site", "_lines", "__lines", "_rule_lines")})  # Names used inside.
    out = drop_boilerplate_lines(docs, dropped="cut")
    assert out.columns == [*docs.columns, "cut"]
    found = {r["doc_id"]: (r["text"], r["cut"]) for r in out.collect()}
    assert len(found) == len(rows)
    assert found[3] == ("own 3\n\ntail 3", 2)
    assert found[101] == ("Read more\nbody 1", 0)
    assert found[900] == ("read more\nbody", 0) and found[901] == (None, 0) and found[902] == ("", 0) and found[903] == ("", 1)
    assert drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_lines_on_a_few_per_cent_of_a_large_site_are_cut(spark):
    rows = [(i, "a.example", f"own {i}" + ("\nAll rights reserved" if i % 33 == 0 else "")) for i in range(400)]
    out = drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {r["text"] for r in out.collect()} == {f"own {i}" for i in range(400)}


def test_threads_follow_quotes(spark):
    rows = [
        (1, 0, "a", "Where is the key?\nI looked everywhere."),
        (1, 1, "b", "> Where is the key?\nOn the table."),
        (1, 2, "c", ">> Where is\n>> the KEY?\n> On the table.\nNot any more."),
        (1, 3, "d", "New subject"),
        (1, 4, "a", "> I looked everywhere.\nLook again."),
        (1, 4, "a", "> I looked everywhere.\nLook again."),
        (1, 5, "b", "> nobody said this\nHm."),
        (2, 0, "a", "> On the table.\nOther conversation"),
        (None, 1, "a", "New subject"),
        (2, None, "b", None),
        (2, 3, None, ""),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("thread", charmodel.F.lit(0))
    found = {(r["conv_id"], r["turn"]): r for r in reply_threads(messages).collect()}
    assert len(found) == len(rows) - 1
    get = lambda k: (found[k]["thread"], found[k]["depth"], found[k]["reply_to"], found[k]["text"])
    assert get((1, 1)) == (0, 1, 0, "On the table.")
    assert get((1, 2)) == (0, 2, 1, "Not any more.")
    assert get((1, 3)) == (3, 0, None, "New subject")
    assert get((1, 4)) == (0, 1, 0, "Look again.")
    assert get((1, 5)) == (5, 0, None, "Hm.")
    assert get((2, 0)) == (0, 0, None, "Other conversation")
    assert found[(1, 1)]["formatted"] == "<|b|>\nOn the table."
    assert reply_threads(messages.limit(0)).count() == 0


def test_long_reply_chain(spark):
    rows = [(1, i, "u", (f"> message {i - 1}\n" if i else "") + f"message {i}") for i in range(70)]
    found = reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r["thread"], r["depth"] - r["turn"]) for r in found} == {(0, 0)}


def test_rates_meet_targets(spark):
    rng = random.Random(4)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(rng.randint(5, 60)))
    rows = [(i, make("abcde") if i % 4 else make("vwxyz"), 1) for i in range(400)] + [(900, None, 1), (901, "", 1), (902, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int")
    labelled = docs.where("doc_id < 200").selectExpr("text", "if(doc_id % 4 = 0, 'late', 'early') domain")
    out = mix_to_targets(docs, {"early": 0.5, "late": 0.5}, labelled)
    rows_out = out.collect()
    assert len(rows_out) == len(rows) and sorted(out.columns) == sorted(["doc_id", "text", "tokens", "membership", "rate", "copies"])
    totals = sum(np.array(r["membership"]) * r["rate"] * r["tokens"] for r in rows_out)
    assert totals[0] / totals.sum() == pytest.approx(0.5, abs=1e-3)
    assert all(r["rate"] >= 0.999 and abs(r["copies"] - r["rate"]) <= 1 for r in rows_out)
    less = mix_to_targets(docs, {"early": 0.9, "late": 0.1}, labelled, total=1000.0).collect()
    assert sum(r["rate"] * r["tokens"] for r in less) == pytest.approx(1000, rel=1e-2)
    assert min(r["rate"] for r in less) >= 0
    assert mix_to_targets(docs.limit(0), {"early": 1.0}, labelled).count() == 0


def test_mixing_stage_keeps_documents_with_rates_below_one(spark, monkeypatch):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, "river der stone und") for i in range(4)], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "language_examples", lambda *a: None)
    monkeypatch.setattr(corpus_pipeline, "mix_to_targets", lambda docs, *a: docs.selectExpr("*", "int(doc_id) AS copies"))
    found = corpus_pipeline.mix_languages(spark, docs, "").collect()
    assert sorted(r["doc_id"] for r in found) == [0, 1, 2, 2, 3, 3, 3]


def test_best_fit_takes_the_tightest_compatible_bin():
    assert best_fit([7, 6, 3, 3], [0, 1, 0, 2], [-1] * 4, 10) == [(0, 0), (1, 0), (1, 6), (0, 7)]
    assert best_fit([5, 5, 5], [-1] * 3, [0, 0, -1], 10) == [(0, 0), (1, 0), (0, 5)]


def test_packing_covers_every_token_once(spark):
    rng = random.Random(6)
    rows = [(i, rng.randint(1, 300), f"s{rng.choice([0, 0, 0, i % 9])}", i // 2 if i % 7 == 0 else i) for i in range(3000)]
    rows += [(5000, 1050, "s1", 1), (5001, 0, "s1", 1), (5002, None, None, None), (5003, 100, None, None)] + [(6000, 40, "s2", 77)] * 6000
    docs = spark.createDataFrame(rows, "doc_id long, length long, source string, cluster long")
    out = pack_documents(docs, capacity=500).toPandas()
    assert set(out[out["bin"].isna()]["doc_id"]) == {5001, 5002}
    placed = out.dropna()
    assert placed["piece_length"].sum() == sum(r[1] or 0 for r in rows)
    assert sorted(placed[placed["doc_id"] == 5000][["piece_start", "piece_length"]].itertuples(index=False, name=None)) == [(0, 500), (500, 500), (1000, 50)]
    for _, b in placed.sort_values("bin_start").groupby("bin"):
        ends = (b["bin_start"] + b["piece_length"]).tolist()
        assert b["bin_start"].tolist() == [0, *ends[:-1]] and ends[-1] <= 500
        assert (b["doc_id"] == 6000).sum() <= 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_near_copies_are_packed_apart(spark):
    rng = random.Random(15)
    text = sentence(rng, 200)
    rows = [(1, text, "a"), (2, text + " More.", "b"), (None, text.upper(), "c"), (4, sentence(rng, 200), "d"), (5, None, "e"), (5, text, "f")]
    found = packing_rows(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    clusters = {r["source"]: r["cluster"] for r in found}
    assert len(found) == 6 and len({clusters[s] for s in "abcf"}) == 1 and clusters["d"] != clusters["a"] and clusters["e"] is not None


def test_storing_a_table_frees_what_was_shuffled_for_it(spark):
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()) if f.getName().startswith("shuffle_")}
    before = files()
    found = stored(spark.range(1000).groupBy((F.col("id") % 300).alias("k")).count(), "counts")
    for _ in range(50):  # Files are deleted in the background.
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before and found.count() == 300


def test_word_model_is_the_same_with_and_without_broadcast(spark, monkeypatch):
    rng = random.Random(21)
    texts = spark.createDataFrame([(i, sentence(rng, 30)) for i in range(60)], "key long, text string")
    scores = []
    for most in (wordmodel.BROADCAST_WORDS, 0):
        monkeypatch.setattr(wordmodel, "BROADCAST_WORDS", most)
        found = wordmodel.text_scores(texts, wordmodel.train(texts.select("text"))).collect()
        scores.append({r["key"]: r["total"] for r in found})
    assert len(scores[0]) == 60 and scores[0] == pytest.approx(scores[1])


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_token_files_round_trip(spark, tokenizer_json):
    from tokenizers import Tokenizer

    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(300)]
    texts += ["", None, " ", "  two  spaces   three ", "line\n\n next\t tab \n", "é ü  x", "word " * 30000, "a\r\n b", "\x1c x\x1f y", "don't  'll  ", texts[0]]
    rows = [(None if i == 5 else i % 305, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    folder = token_files.new_dataset(spark)
    token_files.write_token_files(docs, folder, tokenizer_json, end_id=2)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    encode = Tokenizer.from_str(tokenizer_json).encode
    expected = Counter((i, tuple([*encode(t or "", add_special_tokens=False).ids, 2])) for i, t, _ in rows)
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in found) == expected
    assert [r["doc_id"] or -1 for r in found] == sorted(r["doc_id"] or -1 for r in found)
    start = 0
    for r in found:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]
    some = token_files.read_token_files(spark, folder, doc_ids=[17, 4, 99999]).collect()
    assert {r["doc_id"] for r in some} == {4, 17}


def test_pieces_are_encoded_once_and_give_the_ids_of_whole_texts(tokenizer_json):
    from tokenizers import Tokenizer

    tokenizer, known = Tokenizer.from_str(tokenizer_json), {}
    texts = ["a  b   c \n d", "x<|endoftext|> y <|endoftext|>", "it's 'sz    b", " \t a", "  ", "\u3000 z é🙂 🙂", "zero \0 byte\0 x", "ends ", None, ""]
    whole = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]
    assert token_files.encoder(tokenizer, 2, known)(texts) == whole
    # Another task of the same worker encodes nothing again.
    assert token_files.encoder(tokenizer, 2, dict.fromkeys(known, b""))(texts) == [b"\x02\0\0\0"] * len(texts)


def test_empty_token_files(spark, tokenizer_json):
    folder = token_files.new_dataset(spark)
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, tokenizer_json)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = start = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == start.columns and docs.count() > start.count() * 0.7, name
    packed = stage_rows = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert {r["doc_id"] for r in stage_rows.select("doc_id").collect()} == {r["doc_id"] for r in docs.collect()}
    assert packed.where("bin IS NOT NULL").count() >= docs.where("text <> ''").count() - 5
    assert math.isclose(packed.agg({"piece_length": "sum"}).first()[0], docs.select(corpus_pipeline.word_count().alias("n")).agg({"n": "sum"}).first()[0])
