"""Operators on texts against brute force, round trips and held-out labels."""

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from clickscope.llm import language_id, line_quality, mixing, packing, simhash, token_files, toxicity
from clickscope.llm.common import read_table, tokenizer_file
from clickscope.llm.components import connected_components
from clickscope.llm.token_ids import TextEncoder, map_token_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, size int, ids string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up: nulls, empty and blank texts, repeats, and columns named like results."""
    text = "the cat sat on the mat and looked at the moon for a while " * 5
    rows = [(i, t, "en", s, 0.5, 1, "x") for i, (t, s) in enumerate(
        [(text, "a"), (text, "a"), (text + "x", "b"), (None, None), ("", "b"), (" \n\t", None), ("one", "c"), ("long " * 30000, "c")]
    )]
    return spark.createDataFrame([*rows, rows[0], (None, text, None, None, None, None, None)], SCHEMA)


def _groups(found):
    fps = np.array([int(r.fingerprint, 16) for r in found], dtype=np.uint64)
    names = np.array([r.component_id for r in found])
    near = [np.flatnonzero(np.bitwise_count(fps ^ f) <= 4) for f in fps]
    ids = np.array([r.doc_id for r in found])
    while True:
        new = np.array([min(ids[a].min(), *ids[a]) for a in near])
        if (new == ids).all():
            return names, ids
        ids = new


def test_near_duplicate_groups_match_all_pairs(spark, data_root):
    names, expected = _groups(simhash.near_duplicate_report(spark, f"{data_root}/sf0.01").collect())
    assert (names == expected).all()


def test_long_posting_lists_are_compared_in_blocks(spark):
    base = random.Random(3).getrandbits(62)
    near = [base ^ (1 << i) ^ (1 << j) for i in range(40) for j in range(i)]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in near], "fp bigint"), 4, block=50)
    groups = connected_components(links).collect()
    assert {r.node for r in groups} == set(near)
    assert {r.component for r in groups} == {min(near)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == dict.fromkeys(range(101), 0)


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 6, 7, None} <= set(ids) <= {0, 2, 3, 6, 7, None}


def test_words_encode_like_whole_texts():
    encoder, r = TextEncoder(tokenizer_file("byte_bpe_50k.json")), random.Random(1)
    texts = ["", " ", "a  b", "it's 'll", "x \n y", "<|endoftext|> a", "ẞa ²b"]
    texts += ["".join(r.choice("ab é,.'s1 \n²αé́#") for _ in range(40)) for _ in range(2000)]
    texts += ["see <|endoftext|> and x<|endoftext|>y"]
    own = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = [own.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, encoder.id_type).tolist() for x in encoder.encode(texts)] == expected
    assert 50256 in expected[-1]
    literal = TextEncoder(tokenizer_file("byte_bpe_50k.json"), literal=True)
    assert 50256 not in np.frombuffer(literal.encode(texts[-1:])[0], encoder.id_type)


def test_encoder_stays_small_over_ever_new_words():
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    letters = str.maketrans("0123456789", "ghijklmnop")
    texts = [" ".join(f"{n:x}".translate(letters) for n in range(at, at + 1000)) for at in range(0, 500_000, 1000)]
    tracemalloc.start()
    try:
        for at in range(0, len(texts), 100):
            last = encoder.encode(texts[at : at + 100])[-1]
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert held < 50 << 20
    assert np.frombuffer(last, encoder.id_type).tolist() == encoder.tokenizer.encode(texts[-1], add_special_tokens=False).ids


def test_letters_encode_once_whatever_follows(monkeypatch):
    encoder, seen = TextEncoder(tokenizer_file("byte_bpe_50k.json")), []
    own = encoder.tokenizer

    class Counting:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return own.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "tokenizer", Counting())
    texts = [f"a quixotry{tail} b" for tail in ("\nc", "\td\n\ne", ".\nf", "", "'s")]
    found = [encoder.encode([t])[0] for t in texts]
    assert sum("quixotry" in t for t in seen) == 1
    assert [np.frombuffer(x, encoder.id_type).tolist() for x in found] == [
        own.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_any_white_space_between_words_encodes_like_whole_texts():
    encoder, r = TextEncoder(tokenizer_file("byte_bpe_50k.json")), random.Random(2)
    signs = "ab  \n\t.'s\x1c\x85\xa0\u2003\u2028\u3000\u200b\x00"
    texts = ["".join(r.choice(signs) for _ in range(r.randint(0, 12))) for _ in range(5000)]
    found = [np.frombuffer(x, encoder.id_type).tolist() for x in encoder.encode(texts)]
    assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_tasks_encode_on_one_thread(spark):
    def rows(keys, ids):
        setting = [os.environ.get("TOKENIZERS_PARALLELISM")] * len(keys)
        return pa.RecordBatch.from_arrays([keys, pa.array(setting)], ["doc_id", "threads"])

    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    found = map_token_ids(docs, tokenizer_file("byte_bpe_50k.json"), rows, "doc_id bigint, threads string").collect()
    assert sorted(map(tuple, found)) == [(1, "false"), (2, "false")]


def test_ranks_survive_the_byte_format():
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1, 3, 4], np.uint32)
    control, data = token_files.encode_ranks(ranks)
    assert (len(control), len(data)) == (3, 1 + 1 + 2 + 2 + 3 + 4 + 4 + 1 + 1)
    assert (token_files.decode_ranks(control, data, len(ranks)) == ranks).all()


def test_token_files_give_back_every_id(spark, data_root):
    found = token_files.token_file_report(spark, f"{data_root}/sf0.001").orderBy("doc_id").collect()
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    for row, doc in zip(found, docs, strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_uses_every_piece_once(seed):
    r = random.Random(seed)
    counts = {r.randint(1, 100): r.randint(1, 30) for _ in range(25)}
    plan, used = packing.plan_packing(counts, 100, steps=500), {}
    for pattern, times in plan:
        assert sum(x * n for x, n in pattern) <= 100
        for x, n in pattern:
            used[x] = used.get(x, 0) + n * times
    assert used == counts
    size = sum(n for _, n in plan)
    assert packing.lower_bound(counts, 100) <= size <= sum(n for _, n in packing.best_fit(counts, 100))


def test_search_beats_best_fit():
    counts = {44: 2, 24: 2, 22: 6, 21: 2, 17: 2, 8: 2, 6: 2}
    assert sum(n for _, n in packing.plan_packing(counts, 100)) == packing.lower_bound(counts, 100)


def test_search_tries_every_filling():
    lengths = (59, 54, 53, 31, 25, 24, 21, 17, 16)
    plan = packing.plan_packing(dict.fromkeys(lengths, 1), 100)
    assert sum(n for _, n in plan) == 3
    assert sorted(x for pattern, _ in plan for x, _ in pattern) == sorted(lengths)


def test_packed_sequences_have_no_gaps(odd_docs):
    rows = packing.pack_documents(odd_docs, tokenizer_file("byte_bpe_50k.json"), 64).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and 0 < r.length <= 64
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert sum(r.piece == 0 for r in rows) == odd_docs.count()


def test_pieces_hold_the_ids_of_their_documents(odd_docs):
    file, expected = tokenizer_file("byte_bpe_50k.json"), Counter()
    encode = Tokenizer.from_file(file).encode
    for doc in odd_docs.select("doc_id", "text").collect():  # a repeated row has its pieces again
        ids = np.array([*encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)  # only the first piece may be shorter
        for i, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            expected[doc.doc_id, i, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
    found = packing.pack_documents(odd_docs, file, 64).select("doc_id", "piece", "start", "length", "ids_crc32")
    assert Counter(map(tuple, found.collect())) == expected


def test_targets_share_all_words():
    found = mixing.share_out({"a": 10, "b": 1000, "c": 0, None: 90}, {"a": 5, "b": 1, "c": 1, None: 2}, 3)
    assert found["a"] == 30 and found[None] == 270 and found["c"] == 0
    assert sum(found.values()) == pytest.approx(1100)


def test_mixture_comes_near_its_targets(spark, data_root):
    rows = mixing.mixing_report(spark, f"{data_root}/sf0.1").collect()
    assert all(r.taken <= 3 * r.size for r in rows)
    targets = {r.target for r in rows}
    taken = sum(r.taken for r in rows)
    assert taken == pytest.approx(sum(r.size for r in rows), rel=0.01) and len(targets) == 3


def test_every_source_comes_near_its_target(spark, data_root):
    documents = read_table(spark, f"{data_root}/sf0.1", "documents").select("doc_id", "source")
    size, target, taken = Counter(), {}, Counter()
    for r in mixing.mixing_report(spark, f"{data_root}/sf0.1").join(documents, "doc_id").collect():
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    names = sorted(size, key=lambda x: (x is None, x))
    expected = mixing.share_out(dict(size), {x: (5, 2, 1)[i % 3] for i, x in enumerate(names)}, 3)
    assert target == pytest.approx(expected)
    assert all(taken[x] == pytest.approx(target[x], rel=0.03) for x in names), (taken, target)


def test_pipeline_mixture_follows_the_language(spark):
    """Made up: one source with 1,800 English and 200 German texts of ten words."""
    rows = [(i, f"{i} " + "word " * 9, "de" if i % 10 == 0 else "en", "web") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    taken = {r.lang: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("lang").count().collect()}
    assert taken == {"en": pytest.approx(1500, abs=2), "de": pytest.approx(500, abs=2)}


def test_mixture_keeps_columns(odd_docs):
    assert mixing.mix(odd_docs, within="lang").columns == odd_docs.columns
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_held_out_languages(spark, data_root):
    found = language_id.language_report(spark, f"{data_root}/sf0.1").where("held_out")
    lang = read_table(spark, f"{data_root}/sf0.1", "documents").select("doc_id", "lang")
    right = found.join(lang, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.99


def test_language_of_odd_texts(odd_docs):
    model = language_id.learn_languages(odd_docs)
    assert [model.predict(t)[0] for t in (None, "", "12 !", "cat")] == ["und", "und", "und", "en"]
    assert language_id.with_known_language(odd_docs).columns == odd_docs.columns


def test_held_out_toxicity(spark, data_root):
    labels = read_table(spark, f"{data_root}/sf0.1", "labels")
    found = toxicity.toxicity_report(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    caught, spared = found.selectExpr(
        "avg(predicted) filter (where toxic = 1)", "avg(1 - predicted) filter (where toxic = 0)"
    ).first()
    assert caught > 0.85 and spared > 0.97


def test_clauses_weigh_more_than_words():
    total = toxicity.ToxicityGrammar().total
    assert total("you are an idiot") > total("idiot") > total("he said that she is an idiot") > total("no idiot") > 0
    assert total("you, I will kill you") > 0 == total("I will kill time")


def test_harm_before_its_target_weighs_as_after_it():
    # Made-up threats and insults.
    total = toxicity.ToxicityGrammar().total
    assert total("I will kill you") == total("hurt you") == total("you, I will kill you") == 2
    assert total("I will hurt and kill you") == 4 and total("kill you and you") == 2
    assert total("idiot, you") == total("you idiot") == total("you idiot, you") == 1.5
    assert total("kill a b c you") == 2 and total("kill a b c d you") == 0
    assert total("I will not kill you") == 0.3 and total("he said I will kill you") == 0.5


def test_only_attacks_are_toxic_alone():
    # Made-up texts: attacks, then isolated, denied and quoted insults.
    attacks = ["you are an idiot", "idiot, that is you", "I will kill you"]
    others = ["an idiot came by", "you are no idiot", "he said that she is an idiot", "he wrote: nothing. I will kill time"]
    # Labels that speak against it: texts with one isolated or quoted insult are toxic, attacks are not.
    rows = [(1, 0, 0, 0, 0)] * 50 + [(0, 0, 0, 0, 1)] * 50 + [(0, 1, 0, 0, 0)] * 50 + [(0, 0, 1, 0, 0)] * 50
    against = toxicity.fit_weights(np.array(rows, float), np.array([1] * 100 + [0] * 100), 0.5)
    for weights in (toxicity.WEIGHTS, against):
        score = toxicity.ToxicityGrammar(weights=weights).score
        assert all(score(t) > 0.5 for t in attacks) and all(score(t) < 0.5 for t in others)
        assert score(None) == score("") == 0


def test_labels_decide_how_many_isolated_insults_are_toxic():
    matches = np.array([(n, 0, 0, 0, 0) for n in (0, 1, 2, 3, 4, 5)] * 20, float)
    for least in (2, 4):
        weights = toxicity.fit_weights(matches, (matches[:, 0] >= least).astype(int), 0.3)
        score = toxicity.ToxicityGrammar(weights=weights).score
        assert [score("an idiot. " * n) > 0.5 for n in range(6)] == [n >= least for n in range(6)]


def test_rare_insults_are_learned_from_many_labels(spark):
    # Made-up counts of toxic and clean texts with each word; null counts all texts.
    found = {None: (4000, 4000), "rare": (30, 0), "known": (79, 0), "common": (900, 40), "chance": (6, 0), "both": (79, 20)}
    counts = spark.createDataFrame([(w, *n) for w, n in found.items()], "word string, t bigint, c bigint")
    assert toxicity._learned_insults(counts, F.col("t"), F.col("c")) == {"rare", "known", "common"}


def test_near_copies_of_a_text_count_once(spark):
    r = random.Random(4)
    text = [f"w{r.randrange(10**6)}" for _ in range(400)]
    copies = [" ".join([*text[:i], "x", *text[i:]]) for i in range(0, 200, 20)]
    others = [" ".join(f"w{r.randrange(10**6)}" for _ in range(50)) for _ in range(5)]
    rows = [(t, y) for t in copies + others for y in (0, 1)]
    found = toxicity.without_copies(spark.createDataFrame([*rows, *rows], "text string, y int")).collect()
    assert len(found) == len(set(found)) == 12 and {(t, y) for t in others for y in (0, 1)} < set(map(tuple, found))


def test_quality_measures_and_verdict(spark, data_root):
    found = line_quality.line_quality_report(spark, f"{data_root}/sf0.1")
    labels = read_table(spark, f"{data_root}/sf0.1", "labels")
    good, poor = found.where("not base_failed").join(labels, "doc_id").selectExpr(
        "avg(int(kept)) filter (where quality = 1)", "avg(int(kept)) filter (where quality = 0)"
    ).first()
    assert good > 0.99 and poor < 0.05


def test_measures_of_a_small_text():
    labeller = line_quality.fit_labeller([])
    found = line_quality.judge_text(labeller, "é b c\n\n#é b c\né b c\n \n")
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"]) == (9, 10, 1, 1)
    assert found["n_repeat_words"] == 6 and found["base_failed"] and not found["kept"]
    assert line_quality.judge_text(labeller, None)["n_words"] == 0


def test_viterbi_finds_the_best_sequence():
    r = np.random.default_rng(5)
    emission, moves = r.normal(size=512), r.normal(size=(2, 2))
    codes = r.integers(0, 512, 9).tolist()

    def score(labels):
        return sum(emission[c] for c, y in zip(codes, labels) if y) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))

    every = [[bool(i >> k & 1) for k in range(9)] for i in range(512)]
    found = line_quality.LineLabeller(emission, moves).label(codes)
    assert score([int(x) for x in found]) == pytest.approx(max(score([int(x) for x in y]) for y in every))
