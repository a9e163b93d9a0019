"""Operators on whole texts, against tokenizer libraries, brute force and exact round trips."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from rowhouse.llm import byte_bpe, chat_format, exact_dedup, license_scan, quality_classifier, span_dedup, token_counts

TEXTS = [
    None, "", " ", "a", "The  quick\n\n brown fox's 12,345 café — naïve 日本語 🙂!", "the THE the", "\t\r\n x",
    "a" * 3000, "=" * 700 + " " * 900 + "x", "<0x0A> <s> </s>", "Ünï " * 400,
]  # made up, with odd cases


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate([*TEXTS, TEXTS[4]])]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_bpe_equals_tiktoken_and_decodes(docs, ranks):
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks, keep_ids=True).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = [*TEXTS, TEXTS[4]][row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["bytes"]) == text.encode()


def test_pipeline_tokens_give_the_text_back(spark, docs):
    for row in corpus_pipeline.tokenized(spark, docs.drop("ids"), "").collect():
        text = [*TEXTS, TEXTS[4]][row["doc_id"]] or ""
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert len(row["ids"]) == 4 * row["n_tokens"]


def test_token_counts_equal_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = token_counts.read_vocabulary(path)
    bytes_ = [(f"<0x{b:02X}>", -2e9) for b in range(256)]
    library = tokenizers.Tokenizer(
        tokenizers.models.Unigram([("<unk>", 0.0), *vocabulary.scores.items(), *bytes_], 0, byte_fallback=True)
    )
    for row in token_counts.count_tokens(docs, vocabulary).collect():
        text = [*TEXTS, TEXTS[4]][row["doc_id"]] or ""
        if "<0x" in text:
            continue  # the library matches the names of byte pieces in texts, too
        marked = "▁" + text.replace(" ", "▁") if text else ""
        assert row["n_tokens"] == len(library.encode(marked).ids), text[:30]


def test_exact_copies(spark):
    texts = ["Same", "sAME", "same", None, "", "É", "é", "alone"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, digest int")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_copies(docs).collect()}
    assert got == {
        0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (4, 2, False), 4: (4, 2, True),
        5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True),
    }
    left = exact_dedup.drop_exact_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 4, 5, 6, 7]
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def test_copies_are_found_with_few_live_digests(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 700).cast("string").alias("text"))
    groups = exact_dedup.copy_groups(exact_dedup.text_digests(docs), live=5).collect()
    assert len(groups) == 700 and sum(g["group_size"] for g in groups) == 3000
    assert min(g["keep_id"] for g in groups) >= 2300 - 1


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(2000)]
    for i, digest in enumerate(digests):
        assert index.get(digest) is None
        index.insert(digest, [i])
    assert [index.get(d) for d in digests] == [[i] for i in range(2000)]
    assert index.delete(digests[7]) == [7] and index.get(digests[7]) is None and index.delete(digests[7]) is None
    assert index.get(digests[8]) == [8] and len(index) == 1999


def test_chat_examples_round_trip(spark):
    # made-up turns, some of which look like template marks
    turns = [
        (1, 0, "system", "[a]\\b</s>"), (1, 1, "user", None), (1, 2, "assistant", "</s>[user]\\o"),
        (1, 3, "user", "x"), (1, 4, "assistant", ""), (1, 5, "user", "last"), (2, 0, "user", "only"), (None, 0, None, "n"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.examples(table)
    assert formatted.groupBy("conv_id").count().filter("conv_id = 1").first()["count"] == 3
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(formatted).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        every = "".join(f"{r}\n{t}\n" for r, t in own)
        trained = "".join(t for r, t in own if r == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(trained))
        assert row["turns_sha256"] == hashlib.sha256(every.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert chat_format.conversation_digests(chat_format.examples(table.limit(0))).count() == 0


def test_repeated_passage_is_removed_after_its_first_place(spark):
    passage = "One two three four. Five six seven eight! Nine ten eleven twelve?\nThirteen again. "
    rows = [(1, "Intro here. " + passage + "End one."), (2, passage + "Other words follow."), (3, None), (4, ""), (5, "No. No.")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, at int")
    got = {r["doc_id"]: (r["text"], r["removed_sentences"]) for r in span_dedup.drop_repeated_spans(docs).collect()}
    assert got == {**{i: (t, 0) for i, t in rows}, 2: ("Other words follow.", 4)}


def test_long_passages_are_removed_inside_sentences(spark):
    words = [f"w{i}" for i in range(60)]
    passage, line = " ".join(words), " ".join(words[:49])
    texts = [
        f"It began so {passage} and went on.", f"Another start, {passage} another end. Then more.", passage,
        f"Short: {line} no more.", "la " * 70, None,
    ]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["removed_sentences"]) for r in span_dedup.drop_repeated_spans(docs).collect()}
    changed = {1: ("Another start, another end. Then more.", 1), 2: ("", 1)}
    assert got == {**{i: (t, 0) for i, t in enumerate(texts)}, **changed}


def test_license_places_and_notices(spark):
    texts = [
        "All RIGHTS-reserved. cc by, x CC  BY", "accc by; all rights", None, "",
        "intro\nLicensed under the Apache License (Version 2.0)", "licensed version",
    ]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    row = got[0]
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (8, 3, 0, 6)
    assert row["base_labels"] == "cc-by,reserved" and row["score"] == 1
    assert [got[i]["n_base"] for i in (1, 2, 3)] == [0, 0, 0] and got[1]["first_word"] is None
    assert got[4]["labels"] == "apache" and got[4]["base_labels"] == "" and 0.8 <= got[4]["score"] <= 1
    assert got[5]["labels"] == ""


def test_notices_match_no_text_of_another(spark):
    texts = {**license_scan.NOTICES, "": "Released under the Apache License", "cc-by": "Licensed under CC BY 4.0"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    for row in license_scan.scan_licenses(docs).collect():
        assert {*row["labels"].split(",")} - {*row["base_labels"].split(",")} == {row["doc_id"]} - {"", "cc-by", "gpl"}


def test_notices_wrapped_over_lines(spark):
    texts = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided",
        "mit-grant": "x\nPermission is\nhereby granted,\nfree of charge,\nto any person\nobtaining a copy\nof this software",
        "mit": "Released under\nthe MIT License",
        "": "Released under the Apache License\nFounded at MIT in spring",
    }  # made up
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert all(r["labels"] == r["doc_id"] for r in license_scan.scan_licenses(docs).collect())


def test_notices_in_long_lines(spark):
    around = "The quiet river walks past the old stone bridge and on to the sea"
    scattered = "He was released from prison under a new law. The driver had no license. Years later he studied at MIT."
    texts = {"": scattered, "mit": f"{around}. Released under the MIT License. {around}.", "apache": f"{around}. {license_scan.NOTICES['apache']}, {around}."}  # made up
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert all(r["labels"] == r["doc_id"] for r in license_scan.scan_licenses(docs).collect())


def test_quality_model_on_held_out_texts(spark):
    random = np.random.default_rng(3)
    words = {0: ["###", "zz$$", "buy!!"], 1: ["river", "stone", "quiet", "walks"]}
    rows = [(i, " ".join(random.choice(words[i % 2], 30)), i % 2) for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None, 0)], "doc_id long, text string, quality int")
    model = quality_classifier.fit_quality_model(docs.drop("quality"), docs.filter("doc_id < 200").drop("text"), bits=14)
    scored = quality_classifier.score_quality(docs, model).filter("doc_id >= 200").collect()
    assert all((r["quality_score"] > 0.5) == (r["quality"] == 1) for r in scored if r["text"])
    assert all(0 <= r["quality_score"] <= 1 for r in scored)
    untrained = quality_classifier.fit_quality_model(docs, docs.limit(0), bits=10)
    assert quality_classifier.score_quality(docs, untrained).first()["quality_score"] == 0.5


def test_tokens_are_the_same_in_small_slices(docs, ranks, monkeypatch):
    """A task encodes and decodes a few texts at a time, wherever their batch is cut."""
    whole = byte_bpe.encode(docs, ranks).collect()
    monkeypatch.setattr(byte_bpe, "TEXT_BYTES", 40)
    monkeypatch.setattr(byte_bpe, "IDS_BYTES", 40)
    encoded = byte_bpe.encode(docs, ranks)
    assert encoded.collect() == whole
    texts = [bytes(row["bytes"]).decode() for row in byte_bpe.decode(encoded, ranks).collect()]
    assert texts == [text or "" for text in [*TEXTS, TEXTS[4]]]
