"""Text operators on small tables with odd rows, against direct versions. All texts are made up for the tests."""

import gzip
import io
import os
import random
import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from panelcheck.llm import benchmark_leaks, bpe, chunks, files, page_text, personal_data, quality, queries, repeated_text, set_join, url_filter, web_archive
from pyspark import Broadcast, SparkContext
from pyspark.sql import functions as F

WORDS = [f"{a}{b}" for a in ("sta", "mor", "ven", "lu", "pri") for b in ("ck", "den", "ta", "sso", "gle", "x")]


def passage(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def documents(spark):
    files.ship_package(spark)
    long = passage(120, 1)
    rows = [(1, long), (2, long), (3, long + " end"), (4, passage(90, 2)), (5, None), (6, ""), (6, ""), (7, "two words"), (8, "Two  WORDS"), (None, long), (9, "tick " * 200)]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")


def test_near_copies_form_groups(documents):
    got = {(r.doc_id, r.n_shingles > 0, r.component_id) for r in set_join.similar_groups(documents).collect()}
    assert got == {(1, True, 1), (2, True, 1), (3, True, 1), (None, True, 1), (4, True, 4), (5, False, 5), (6, False, 6), (7, True, 7), (8, True, 7), (9, True, 9)}


def test_one_of_each_group_stays_though_ids_are_missing_or_repeated(spark):
    a, b, c, d = (passage(100, k) for k in range(30, 34))
    rows = [(1, a), (1, a), (None, a + " end"), (4, b), (4, a + " stop"), (None, c), (None, d), (None, d + " end"), (5, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.text and r.text.removesuffix(" end")) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (4, b), (None, c), (None, d), (5, None), (None, "")], key=str)


def test_repeats_are_cut_as_a_direct_search_does(documents):
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    windows = {}
    for _, t in texts:
        for i in range(len(t) - 199):
            windows[t[i : i + 200]] = windows.get(t[i : i + 200], 0) + 1
    expected = []
    for doc, t in texts:
        gone = {j for i in range(len(t) - 199) if windows[t[i : i + 200]] > 1 for j in range(i, i + 200)}
        expected.append((str(doc), len(t), bytes(c for i, c in enumerate(t) if i not in gone)))
    got = [(str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in repeated_text.remove_repeats(documents).collect()]
    assert sorted(got) == sorted(expected)


def test_a_passage_in_many_surroundings_is_spread_and_cut(spark):
    files.ship_package(spark)
    rng = random.Random(3)
    letters = [chr(c) for c in range(97, 123)]
    shared = "".join(rng.choices(letters, k=250))
    rows = [(i, "".join(rng.choices(letters, k=60)) + shared + "".join(rng.choices(letters, k=60))) for i in range(8000)]
    docs = spark.createDataFrame([*rows, (8000, "ab" * 700)], "doc_id long, text string")

    texts = docs.select("text", F.xxhash64("text").alias("text_id"))
    parts = repeated_text._parts_to_compare(texts, repeated_text._stretches_met_again(texts))
    shards = parts.groupBy("anchor", "shard").agg(F.sum(F.length("bytes")).alias("size")).collect()
    assert max(Counter(r.anchor for r in shards).values()) > 1
    assert max(r.size for r in shards) < 2 * repeated_text.SHARD_BYTES

    windows = Counter(hash(t[i : i + 200]) for _, t in rows for i in range(len(t) - 199))
    expected = {8000: ""}
    for doc, t in rows:
        gone = [i for i in range(len(t) - 199) if windows[hash(t[i : i + 200])] > 1]
        expected[doc] = t[: gone[0]] + t[gone[-1] + 200 :]
    assert {r.doc_id: bytes(r.kept).decode() for r in repeated_text.remove_repeats(docs).collect()} == expected


def test_suffixes_are_in_order_with_their_common_prefixes():
    rng = random.Random(8)
    for text in (b"a", b"aaaa" * 300, b"\0\0x\0" * 90, b"abcab" * 250 + b"q", bytes(rng.choices(b"ab", k=1500))):
        order = repeated_text.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        direct = [0] + [min(len(os.path.commonprefix([text[i:], text[j:]])), repeated_text.WINDOW) for i, j in zip(order, order[1:])]
        assert repeated_text.common_prefixes(np.frombuffer(text, np.uint8), order).tolist() == direct


def test_a_stretch_longer_than_a_shard_is_cut_whole(spark):
    files.ship_package(spark)
    docs = spark.createDataFrame([(1, "a" * 2_500_000), (2, "b" * 150)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_text.remove_repeats(docs).collect()} == {1: 2_500_000, 2: 0}


def test_benchmark_passages_are_found_despite_case_and_marks(spark, documents):
    item = passage(30, 5)
    items = spark.createDataFrame([(1, item), (2, None), (3, passage(25, 6))], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{passage(50, 7)} {item.upper()}!! {passage(9, 8)}"), (2, passage(80, 9)), (3, None)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_matches(docs, items).collect()] == [(1, 1)]


def test_a_large_benchmark_is_matched_one_block_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "ITEMS", 2)
    held, most = set(), []
    make, destroy = SparkContext.broadcast, Broadcast.destroy

    def broadcast(context, value):
        shared = make(context, value)
        if isinstance(value, benchmark_leaks.ItemIndex):
            held.add(id(shared))
            most.append(len(held))
        return shared

    monkeypatch.setattr(SparkContext, "broadcast", broadcast)
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *a: (held.discard(id(self)), destroy(self, *a))[1])
    passages = [passage(30, 20 + k) for k in range(5)]
    spark.createDataFrame(list(enumerate(passages)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, passages[0]), (1, "kept"), (None, passages[4]), (None, None), (2, f"{passages[1]} {passages[3]}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    found = queries.contaminated_documents(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.item_id) for r in found) == [("1", 0), ("2", 1), ("2", 3), ("None", 4)]
    assert most == [1, 1, 1]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept if r.text) == [("1", "kept")] and len(kept) == 2


def test_tokens_equal_the_tokenizer_library_and_decode(spark, documents):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = documents.select("text").union(spark.createDataFrame([("it's  a\n\n tést <|endoftext|> 漢字 \u0085x",)], "text string"))
    tokenizer = bpe.fit_tokenizer(docs, path)
    library = Tokenizer.from_file(path)
    coded = docs.select("text", tokenizer.encode("text").alias("ids"), tokenizer.round_trip("text").alias("both"))
    for r in coded.select("text", "ids", "both", tokenizer.decode("ids").alias("back")).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == (r.text or "") and r.both == (r.ids, r.back)


def test_personal_data_is_found_and_masked(spark):
    text = "é mail ann@site.example or 10.0.0.256, 10.0.0.25; card 4111 1111 1111 1111, +1 (017) 555-7713"
    df = personal_data.find_personal_data(spark.createDataFrame([(text,), (None,), ("",)], "text string"))
    rows = df.collect()
    assert [(s.kind, text[s.start : s.end]) for s in rows[0].spans] == [("email", "ann@site.example"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert rows[1].spans == rows[2].spans == []
    assert personal_data.mask_personal_data(df).first().text == "é mail [EMAIL] or 10.0.0.256, [IP]; card [CARD], [PHONE]"


def test_base_spans_equal_a_direct_search(spark):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
    }
    rng = random.Random(4)
    pieces = ["a.b@c.de", "@", ".", "10.0.0.1", "7.7.7.777", "+44 (0) 555", "-1234", " ", "é", "漢", "mail ", "\n", "x"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 3, 40, 900]))) for _ in range(150)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "n int, text string"))
    for r in found.collect():
        for kind, (pattern, valid) in patterns.items():
            direct = [m.span() for m in re.finditer(pattern, r.text) if valid(m[0])]
            assert [(s.start, s.end) for s in r.spans if s.kind == kind] == direct


def test_account_numbers_end_before_words_in_capitals(spark):
    texts = ["DE89370400440532013000 OK", "PAY DE89 3704 0044 0532 0130 00 NOW", "DE88370400440532013000"]  # a published sample number
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [[r.text[s.start : s.end] for s in r.spans if s.kind == "iban"] for r in rows] == [["DE89370400440532013000"], ["DE89 3704 0044 0532 0130 00"], []]


def test_url_model_judges_sites_left_out_of_training(spark):
    urls = url_filter.labelled_urls(spark)
    model = url_filter.fit_url_model(urls.filter("name % 7 != 3"))
    judged = url_filter.judge_urls(urls.filter("name % 7 = 3"), model, [], key="unwanted").collect()
    for label, verdict, share in ((0.0, "allow", 0.95), (1.0, "block", 0.8)):
        assert np.mean([r.verdict == verdict for r in judged if r.unwanted == label]) > share


def test_url_rules_take_the_longest_and_the_model_the_rest(spark):
    urls = ["http://A.org/x", "http://b.a.org/bad/1", "http://best-casino.example/slots", None, "no scheme"]
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = sorted(url_filter.judge_urls(df, model, [("org/", "allow"), ("a.org/bad/", "block")]).collect())
    assert [(r.host, r.rule, r.verdict) for r in rows[:3]] == [("a.org", "org/", "allow"), ("b.a.org", "a.org/bad/", "block"), ("best-casino.example", None, "block")]
    assert [(r.host, r.path) for r in rows[3:]] == [("", ""), ("", "")]


def test_articles_lose_menus_and_recurring_blocks(spark):
    files.ship_package(spark)
    page = "<nav>menu</nav><div>Join our club today</div><div>Story {0} &amp; more<br>text</div><script>x='</p>'</script>"
    rows = [(i, "http://site.example/1", page.format(i)) for i in range(8)] + [(8, None, None)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i} & more text" for i in range(8)} | {8: ""}


def test_names_of_parts_are_read_by_their_first_word_and_never_skip_the_body():
    page = page_text.parse('<body class="page header"><div class="cookie-banner">Accept</div><p>Story</p><ul id=comments_list><li>First!</ul><div class="with-sidebar">more</div></body>')
    assert [text for text, _, _ in page.blocks] == ["Story", "more"]


def test_arc_records_of_both_versions_are_read_and_converted():
    for version, extra in (("1", ""), ("2", " 200 - - 0 f.arc")):
        names = f"{version} 0 x\nfields\n"
        content = b"HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\na\nb"
        data = f"filedesc://x 0 0 text/plain {len(names)}\n{names}\nhttp://a/ 1.1.1.1 20240102030405 text/html{extra} {len(content)}\n".encode() + content + b"\n"
        ((arc, read),) = web_archive.read_arc(io.BytesIO(data))
        assert read == content
        record = web_archive.warc_record(arc, read, "<urn:x>", None)
        ((head, block),) = web_archive.read_warc(gzip.open(io.BytesIO(gzip.compress(record))))
        assert block == content and head["warc-date"] == "2024-01-02T03:04:05Z"


def test_converted_archives_keep_each_payload_once(spark, tmp_path):
    files.ship_package(spark)
    payloads = [b"", b"same", b"a\r\n\r\nb", b"same", b"", "é".encode(), b"same"]
    archives = []
    for part in range(2):
        names = "1 0 x\nfields\n"
        data = f"filedesc://x 0 0 text/plain {len(names)}\n{names}\n".encode()
        for key in range(part, len(payloads), 2):
            body = f"HTTP/1.1 200 OK\r\nX-Page-Id: {key}\r\nContent-Length: {len(payloads[key])}\r\n\r\n".encode() + payloads[key]
            data += f"http://a/{key} 1.1.1.1 20240102030405 text/html {len(body)}\n".encode() + body + b"\n"
        (tmp_path / f"{part}.arc.gz").write_bytes(gzip.compress(data))
        archives.append((f"file://{tmp_path}/{part}.arc.gz",))
    written = web_archive.convert_archives(spark.createDataFrame(archives, "archive string"), f"file://{tmp_path}/warc")
    got = {r.key: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in web_archive.read_archives(written).collect()}
    firsts = [payloads.index(p) for p in payloads]
    assert got == {k: (len(p), web_archive.digest_of(p), *(("response", None) if firsts[k] == k else ("revisit", firsts[k]))) for k, p in enumerate(payloads)}


def test_chunks_outlast_an_insertion():
    text = passage(600, 3)
    a, b = (set(chunks.chunk_set(t)[0].tolist()) for t in (text, "new words " + text))
    assert len(a & b) >= len(a) - 2 and not len(chunks.chunk_set(None)[0])


def test_quality_model_tells_prose_from_noise():
    texts = [passage(40, i) for i in range(200)] + [passage(40, i).replace(" ", " ### ") for i in range(200)]
    labels = np.repeat([1.0, 0.0], 200)
    model = quality.train(texts[::2], labels[::2])
    assert np.mean((model.scores(texts[1::2]) > 0.5) == labels[1::2]) > 0.95
    assert 0 <= model.scores([None])[0] <= 1


def test_long_texts_are_cut_between_words():
    text = "one  two\n three it's 4x  \t five " * 40
    parts = list(bpe.passages(text, 50))
    assert len(parts) > 10 and "".join(parts) == text
    assert [w for p in parts for w in bpe.split_words(p, None)] == bpe.split_words(text, None)
