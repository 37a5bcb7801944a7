"""Fitted models by their accuracy on unseen texts, and packing by an exact round trip."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose
from wardline.llm import language, packing, quality_classifier, toxicity
from wardline.llm.samples import in_fold
from wardline.llm.tables import read_table


def test_language_of_unseen_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.train_language_model(docs.where(~held_out))
    rows = language.with_language(docs.where(held_out), model).collect()
    assert np.mean([r.language.lang_pred == r.lang for r in rows]) > 0.97
    odd = {r.doc_id: r.language for r in language.with_language(documents(spark, [*ODD_TEXTS, "12 34 !"]), model).collect()}
    assert [odd[k].lang_pred == language.UNKNOWN for k in (1, 2, 3, 4, 10)] == [True, True, True, False, True]
    assert all(0 <= r.score <= 1 for r in odd.values())


def test_only_texts_in_learned_languages_stay(spark, sf_medium):
    docs = read_table(spark, sf_medium, "documents").where("text is not null")
    learned = docs.where("lang != 'fr'")
    model, letters = language.train_language_model(learned), language.train_letter_model(learned)
    kept = {r.lang: r.n for r in language.keep_identified(docs, model, letters).groupBy("lang").agg(F.count("*").alias("n")).collect()}
    given = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    assert all(kept[k] >= 0.995 * given[k] for k in ("de", "en", "es")) and kept.get("fr", 0) < 0.1 * given["fr"]

    # Made-up texts: one common line many times in a short text of another language, then letter noise.
    lines = {r.lang: r.text for r in learned.where("length(text) between 200 and 600").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    rng = np.random.default_rng(1)
    noise = " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(40))
    odd = documents(spark, [f"{lines['en']}\n" * 50 + lines["de"], noise, f"{noise}\n" * 50, None, "12 34"])
    assert [r.doc_id for r in language.keep_identified(odd, model, letters).collect()] == [1]


def test_quality_of_unseen_documents(spark, sf_medium):
    stats = quality_classifier.with_statistics(read_table(spark, sf_medium, "documents"))
    labelled = stats.join(read_table(spark, sf_medium, "labels").select("doc_id", "quality"), "doc_id").cache()
    held_out = in_fold("doc_id", 3, 1)
    model = quality_classifier.fit_discriminant(labelled.where(~held_out))
    rows = quality_classifier.quality_scores(labelled.where(held_out), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.95
    odd = quality_classifier.quality_scores(quality_classifier.with_statistics(documents(spark, ODD_TEXTS)), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_toxicity_of_unseen_texts():
    # Made-up texts; "vile" stands for an insult.
    texts = [prose(k, 60, 5_000) + (" vile vilely vile" if k % 2 else "") for k in range(200)]
    chain = toxicity.fit_chain(texts[:120], [lambda rows: rows % 2, lambda rows: 0 * rows])

    def toxic(text):
        return chain[0].chance({s for w in toxicity.distinct_words(text) for s in toxicity.word_slots(w)}, []) >= 0.5

    assert [toxic(t) for t in texts[120:]] == [bool(k % 2) for k in range(120, 200)]


def test_earlier_categories_change_a_toxic_score():
    # Made-up texts; "vile" stands for an insult.
    texts = [prose(k, 60, 5_000) + (" vile vilely vile" if k % 2 else "") for k in range(160)]
    chain = toxicity.fit_chain(texts, [lambda rows: rows % 2, lambda rows: rows % 2])
    assert chain[1].earlier.shape == (1,) and chain[1].earlier[0] > 0
    slots = {s for w in toxicity.distinct_words(texts[1]) for s in toxicity.word_slots(w)}
    assert chain[1].chance(slots, [1.0]) > chain[1].chance(slots, [0.0])


def test_severe_labels_come_from_the_given_texts_alone():
    insults = {f"insult{k}" for k in range(toxicity.SEVERE_WORDS)}
    words = [insults | {f"w{k}"} for k in range(toxicity.LEAST_TEXTS)] + [{"w1"}, {"fine"}]
    toxic = np.array([1] * toxicity.LEAST_TEXTS + [1, 0])
    assert toxicity.severe_labels(words, toxic).tolist() == [1] * toxicity.LEAST_TEXTS + [0, 0]
    assert toxicity.severe_labels(words[1:], toxic[1:]).sum() == 0


def test_models_take_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = language.train_language_model(docs)
    assert language.with_language(documents(spark, ["some text"]), model).first().language.lang_pred == language.UNKNOWN
    chain = toxicity.train_toxicity(docs, labels)
    assert toxicity.with_toxicity(documents(spark, ["some text"]), chain).first().toxicity.toxic == 0
    stats = quality_classifier.with_statistics(docs).join(labels, "doc_id")
    assert quality_classifier.fit_discriminant(stats).means.shape[0] == 2


def test_packing_is_whole_and_tight(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "It's DOGS' <|ENDOFTEXT|> <|endoftext|> a.b, c... d!!", *(prose(k, 40 * k) for k in range(1, 60))]
    rows = packing.pack_documents(documents(spark, texts).repartition(20), path).collect()

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    total = 0
    for doc_id, text in enumerate(texts, 1):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        total += len(ids)
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [(r.start, r.length) for r in own] == [(s, min(2048, len(ids) - s)) for s in range(0, len(ids), 2048)]
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    for members in sequences.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert len(sequences) <= 1.1 * total / 2048 + 1


def test_pipeline_hands_over_long_texts_in_small_batches(spark):
    def batch_bytes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(corpus_pipeline.BATCH_BYTES)
    try:
        corpus_pipeline.drop_near_duplicates(spark, documents(spark, ODD_TEXTS), "")
        texts = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
        assert texts.mapInArrow(batch_bytes, "size long").agg(F.max("size")).first()[0] < 8 << 20
    finally:
        spark.conf.set(corpus_pipeline.BATCH_BYTES, before)
