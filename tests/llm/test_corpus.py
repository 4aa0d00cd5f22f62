"""Corpus operators on small made-up texts, against brute force, the tokenizers library and exact round trips."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelab.llm.bpe import Codec, encode_documents
from pricelab.llm.decontaminate import find_contamination
from pricelab.llm.frequent_lines import apply_line_rules
from pricelab.llm.hidden_markov import STATES, score_texts, sequence_log10, start_model
from pricelab.llm.licences import find_licences
from pricelab.llm.line_quality import fit_line_model, score_quality
from pricelab.llm.near_duplicates import _postings, near_duplicates
from pricelab.llm.surrogates import replace_personal_data
from pricelab.llm.text import stored
from pricelab.llm.toxicity import fit_examples, score_toxicity
from pricelab.llm.warc import read_archives, write_archives
from pricelab.session import fresh_dir

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, score string"
RANDOM = random.Random(5)
LONG = " ".join(f"w{RANDOM.randrange(900)}" for _ in range(400))


@pytest.fixture(scope="module")
def docs(spark):
    words = LONG.split()
    texts = [LONG, LONG, " ".join(["new", *words[1:]]), " ".join(words[:200]), None, "", "  \n ", "two words", "two words", LONG.upper()]
    return spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)] + [(3, " ".join(words[:200]), None, None)], SCHEMA)


def test_near_copies_share_the_smallest_id(docs):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert [got[i][0] for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 0]
    assert all(kept == (i == component) for i, (component, kept) in got.items())


def test_postings_are_not_broadcast(spark):
    kinds = stored(spark.createDataFrame([(i, 9, [5] * 32) for i in range(3)], "doc_id long, n_shingles long, signature array<int>"), "kinds")
    postings = _postings(kinds)
    assert "Broadcast" not in postings._jdf.queryExecution().executedPlan().toString()
    assert {(r.doc_id, r.n) for r in postings.collect()} == {(0, 3), (1, 3), (2, 3)}


def test_copies_of_a_text_in_the_middle_are_one_class(spark):
    texts = []
    for _ in range(60):
        words = LONG.split()
        for at in range(20, 400, 50):
            words[at + RANDOM.randrange(-15, 15)] = f"new{RANDOM.random()}"
        texts.append(" ".join(words))
    texts[30] = LONG
    copies = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(copies).collect()} == {0}


def test_items_are_found_inside_long_texts(spark, docs):
    item = " ".join(LONG.split()[150:180])
    items = spark.createDataFrame([(1, item), (2, "none of these words occur in any text"), (3, None), (4, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()} == {(0, 1), (1, 1), (2, 1), (3, 1), (9, 1)}


def test_encoding_equals_the_library():
    from tokenizers import Tokenizer
    with open(VOCABULARY, encoding="utf-8") as file:
        codec = Codec(file.read())
    library = Tokenizer.from_file(VOCABULARY)
    parts = ["a", "the", " ", "ing", "\n", "é", "1", "'s", "\t", ".", "=", "日本", "<|endoftext|>", "👩‍👧"]
    for _ in range(2000):
        text = "".join(RANDOM.choices(parts, k=RANDOM.randrange(40)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert codec.decode(codec.encode(text)) == text


def test_archives_return_every_payload(spark):
    big = "é" * 300_000
    pages = spark.createDataFrame([(1, "u", big), (2, "u", big), (3, None, None), (4, "v", "short"), (5, "v", "short")], "page_id long, url string, html string")
    rows = read_archives(write_archives(pages, fresh_dir(spark, "warc"))).orderBy("page_id", "chunk").collect()
    payload = lambda page: b"".join(bytes(r.data) for r in rows if r.page_id == page).decode()
    assert payload(2) == big and payload(3) == "" and payload(4) == payload(5) == "short"
    assert {r.page_id: (r.record_type, r.refers_to) for r in rows}[1] == ("revisit", 2)
    assert all(r.digest == r.declared_digest for r in rows if r.last and r.record_type == "response")


def test_surrogates_keep_identity_and_form(spark):
    # Invented contact details.
    text = "Mail a.b@mail.example.com or (555) 010-7788, Mrs. Vera Stone; again A.B@mail.example.com, 555 010 7788."
    out = replace_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "clean")], "doc_id long, text string"), "key").orderBy("doc_id").collect()
    assert [r.n_entities for r in out] == [5, 0, 0] and out[1].text is None and out[2].text == "clean"
    new = out[0].text
    assert "Stone" not in new and "Mrs. " in new and "7788" not in new
    mails = [w.strip(",") for w in new.split() if "@" in w]
    assert mails[0] == mails[1] != "a.b@mail.example.com"


def test_secrets_in_capitals_are_replaced_in_capitals(spark):
    # Invented keys.
    small = "0123456789abcdef" * 2 + "0badcafe"
    mixed = small[:20].upper() + small[20:]
    text = f'token = "{small.upper()}" or {small} or {mixed}'
    out = replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), "key").first()
    capitals, new, both = out.text[9:49], out.text[54:94], out.text[98:]
    assert out.n_entities == 3 and new != small and new == new.lower()
    assert capitals == new.upper() and both == new[:20].upper() + new[20:]


def test_frequent_lines_deplete_a_text(spark):
    shared, own = " ".join(f"s{i}" for i in range(60)), lambda i: " ".join(chr(0x4E00 + i) + chr(97 + k) for k in range(20))
    rows = [(i, f"{shared}\n{own(i)}", "host") for i in range(30)] + [(99, " ".join(f"q{i}" for i in range(60)), "host"), (100, None, None)]
    got = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[0].kept and got[0].words_left == 20 and got[99].kept and got[100].base_failed


def test_licence_lines(spark):
    rows = spark.createDataFrame([(1, "text\nreleased under the MIT license"), (2, None), (3, "no notice here")], "doc_id long, text string")
    assert [(r.doc_id, r.licence) for r in find_licences(rows).collect()] == [(1, "MIT")]


def test_models_tell_made_up_classes_apart(spark):
    good, bad = "a calm line of plain words.", "$$$ BUY&&& NOW*** idiot $$$"
    rows = [(i, "\n".join([bad if i % 2 else good] * (i % 5 + 1))) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 100").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"), (F.col("doc_id") % 2).cast("int").alias("toxic"))
    quality = {r.doc_id: r.quality_score for r in score_quality(docs, fit_line_model(docs, labels)).collect()}
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, fit_examples(docs, labels)).collect()}
    assert len(quality) == len(toxic) == 202
    assert all((quality[i] >= 0.5) == (i % 2 == 0) and (toxic[i] >= 0.5) == (i % 2 == 1) for i in range(100, 200))


def test_forward_recursion_sums_over_all_state_paths():
    model = start_model()
    sequence = np.array([5, 70, 5, 911])
    total = 0.0
    for path in itertools.product(range(STATES), repeat=len(sequence)):
        chance = model["start"][path[0]] * model["emit"][sequence[0], path[0]]
        for a, b, c in zip(path, path[1:], sequence[1:]):
            chance *= model["move"][a, b] * model["emit"][c, b]
        total += chance
    assert np.isclose(sequence_log10(model, [sequence[:1], sequence])[1], np.log10(total))


def test_likelihood_beats_the_unigram_on_texts_of_two_vocabularies(spark):
    words = "red green blue grey".split(), "uno dos tres cuatro".split()
    rows = [(i, " ".join(RANDOM.choices(words[i % 2], k=120))) for i in range(60)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id % 4 > 0")).collect()}
    assert len(got) == 61 and got[0].n_tokens == got[0].n_known == 121 and got[99].n_tokens == 1
    assert got[0].score > got[0].base_score


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (near_duplicates(docs), find_contamination(docs, items), encode_documents(docs, VOCABULARY), apply_line_rules(docs), find_licences(docs),
                replace_personal_data(docs, "key"), score_quality(docs, fit_line_model(docs, labels)), score_toxicity(docs, fit_examples(docs, labels)),
                score_texts(docs, docs)):
        assert out.count() == 0
