"""Chats, URLs and vectors against direct computations."""

import hashlib

import numpy as np

from clickscope.llm import chat, url_filter, vector_search


def test_conversations_read_back(spark):
    # Made-up turns that hold marks of several templates.
    turns = [
        (1, 0, "system", "<|im_start|>x<|im_sep|>"), (1, 1, "user", "a\\b </s>[INST] ok [/INST]"),
        (1, 2, "assistant", "<|im_next|>\\"), (1, 3, "assistant", ""), (1, 4, "assistant", "é\n<<SYS>>"),
        (2, 0, None, None), (2, None, "user", "first"), (2, 0, None, None),
    ]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    for conv in (1, 2):
        mine = sorted((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv)
        whole = "".join(f"{r}\n{x}\n" for _, r, x in mine)
        loss = "".join(x for _, r, x in mine if r == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(mine), len(loss))
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    text = chat.format_conversations(df).where("conv_id = 1").first().formatted
    assert "[INST]" not in text and "</s>" not in text and text.count("<|im_start|>") == 3


def test_host_path_and_rule(spark):
    urls = {
        "http://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://a.net/fr/#t": ("a.net", "/fr/", "net/fr/", "block"),
        "https://a.com?q=1": ("a.com", "", None, None),
        "no url": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, 1.0) for i, u in enumerate(urls)], "page_id bigint, url string, blocked double")
    found = url_filter.judge_urls(pages).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_suffixes_outside_the_sample_count(spark):
    rows = [(f"http://a.s{i}/", f"a.s{i}", "/", float(i % 2)) for i in range(200)]
    labelled = spark.createDataFrame(rows, "url string, host string, path string, blocked double")
    found = {r.suffix: r.suffix_blocked for r in url_filter.UrlFilter(labelled, most=40, trees=1).suffixes.collect()}
    assert len(found) == 200 and all((found[f"s{i}"] > 0.5) == (i % 2 == 1) for i in range(200))


def test_search_matches_all_scores(spark):
    r = np.random.default_rng(2)
    rows = r.normal(size=(700, 8)).round(1).tolist()
    rows[30:300] = [rows[0]] * 270  # ties
    table = [(i, v) for i, v in enumerate(rows)] + [(9000, None), (9020, [float("nan")] * 8), (None, rows[1]), (9040, [1.0, None])]
    df = spark.createDataFrame(table, "vec_id bigint, embedding array<double>")
    vectors = vector_search.whole_vectors(df)
    found = {}
    for x in vector_search.top_matches(vectors, vectors.where("vec_id % 20 = 0"), 5).collect():
        found[x.query_id, x.rank] = (x.vec_id, x.score)
    whole = np.floor(np.array(rows) * 64).astype(int)
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]
    assert len(found) == 35 * 5


def test_search_of_nothing(spark):
    vectors = vector_search.whole_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))
    assert vector_search.top_matches(vectors, vectors).count() == 0
