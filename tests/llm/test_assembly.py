import os
from array import array
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablelearn.llm import mixing, packing


def test_patterns_use_every_piece_and_leave_little_room():
    counts = {2048: 5, 1500: 7, 548: 3, 300: 11, 100: 40, 7: 9}
    patterns = packing.fill_patterns(counts, 2048)
    used = Counter()
    for pattern, times in patterns:
        assert sum(k * n for k, n in pattern.items()) <= 2048
        used.update({k: n * times for k, n in pattern.items()})
    assert used == counts
    assert packing.fullest(Counter({700: 2, 650: 1, 3: 1}), 1400) == Counter({700: 2})


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packed_sequences_give_the_token_ids_back(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(500, "It's WORLD'S don't!! x1y2 3.14"), (501, "ΑΣ İstanbul Å ß <|endoftext|> x<|endoftext|>y"), (502, "한국어 a\x1cb …")]
    rows = packing.pack(packing.pieces(spark.createDataFrame(corpus + odd, "doc_id long, text string"), path)).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in corpus + odd:
        ids = array("I", b"".join(x for _, x in sorted(documents[i]))).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_an_encoder_remembers_a_bounded_number_of_short_words(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = " ".join(f"x{i}y, word{'s' * i} End; (3.{i})" for i in range(100))
    assert array("I", encoder.encode(text.encode())).tolist() == encoder._tokenizer.encode(text, add_special_tokens=False).ids
    kept = [d for d in (encoder, *vars(encoder).values()) if isinstance(d, dict)]
    assert sum(map(len, kept)) <= 20
    assert max(map(len, encoder)) <= packing.LONGEST_KNOWN


def test_budgets_pass_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 100), ("a", "y", 1000), ("b", "z", 1000)], "_k string, _s string, tokens long")
    weights = {"_k": {"a": 1.0, "b": 1.0}, "_s": {"x": 3.0, "y": 1.0}}
    rows = mixing.leaf_budgets(leaves, ["_k", "_s"], weights, 1000, 1).collect()
    assert {r["_s"]: round(r.budget) for r in rows} == {"x": 100, "y": 400, "z": 500}
    rows = mixing.leaf_budgets(leaves, ["_k", "_s"], {"_k": {"a": 9.0}}, 2000, 1).collect()
    assert {r["_s"]: round(r.budget) for r in rows} == {"x": 100, "y": 1000, "z": 900}


def test_mixture_meets_its_weights(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i % 4 else "b", "old") for i in range(4000)], "doc_id long, text string, source string, copies string")
    levels = {"source": F.col("source")}
    chosen = mixing.mix(docs, levels, {"source": {"a": 1.0, "b": 1.0}}, share=0.8, max_epochs=4)
    used = {r.source: r.n for r in chosen.groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert used == {"a": 1600, "b": 1600}
    assert {r.doc_id for r in chosen.collect()} == {r.doc_id for r in mixing.mix(docs.repartition(7), levels, {"source": {"a": 1.0, "b": 1.0}}, share=0.8, max_epochs=4).collect()}
    assert mixing.mix(docs.where("false"), levels, {}).count() == 0
    null = spark.createDataFrame([(1, None, None, None), (2, "a b", None, None)], docs.schema)
    assert mixing.mix(null, levels, {}, share=1.0).count() >= 1


def test_scarce_languages_are_written_more_than_once(spark):
    langs = ["en"] * 60 + ["de"] * 13 + ["fr"] * 17 + ["es"] * 10
    rows = [(i, "w " * 600, langs[i % 100], "web", 1200) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(r.lang for r in mixed.select("lang").collect()) == {"en": 500, "de": 200, "fr": 200, "es": 100}
