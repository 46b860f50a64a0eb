"""Archives, token files, packing and URL rules: exact round trips and plain searches."""

import hashlib
import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reckon.llm import packing, token_store, url_rules, warc
from reckon.llm.elias_fano import EliasFano
from reckon.llm.tokens import TextEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["a  b \n c", None, "", "it's <|endoftext|> x", "日本 語　テ  ", "long word " * 3000, "a  b \n c"]


def expected_ids(texts):
    return [np.array([*e.ids, 0], "<u4") for e in Tokenizer.from_file(TOKENIZER).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]


def documents(spark):
    ids = [5, -2, 9, 10**12, 3, 4, None]
    return spark.createDataFrame(list(zip(ids, TEXTS, strict=True)), "doc_id long, text string"), ids


def test_encoder_equals_tokenizer(monkeypatch):
    monkeypatch.setattr("reckon.llm.tokens.STRETCH", 40)
    assert [b + b"\0" * 4 for b in TextEncoder(TOKENIZER).encode(TEXTS)] == [i.tobytes() for i in expected_ids(TEXTS)]


def test_elias_fano_round_trip():
    for values in ([], [0], [9, 9, 9], [0, 1, 10**12], list(range(0, 9000, 7)), [3] * 700 + [10**6]):
        coded = EliasFano.from_bytes(EliasFano.of(np.array(values, np.int64)).to_bytes())
        assert coded.between(0, len(values)).tolist() == values == [coded[i] for i in range(len(values))]
        for first in range(0, len(values), 97):
            assert coded.between(first, min(first + 300, len(values))).tolist() == values[first:first + 300]


def test_token_files_round_trip(spark, scratch):
    docs, ids = documents(spark)
    files = token_store.write_tokens(docs, scratch, TOKENIZER)
    found = [tuple(r) for r in token_store.read_documents(files).orderBy("start").collect()]
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0))
    tokens, start, expected = expected_ids(TEXTS), 0, []
    for i in order:
        expected.append((ids[i], start, len(tokens[i]), zlib.crc32(tokens[i].tobytes())))
        start += len(tokens[i])
    assert found == expected
    shard = token_store.TokenFile(files.orderBy("shard").first().path)
    assert shard.doc_id(0) is None and shard.ids(0).tolist() == tokens[-1].tolist()


def test_packing_places_every_token_once(spark):
    docs, ids = documents(spark)
    rows = packing.pack(packing.cut_pieces(docs, TOKENIZER, capacity=256), capacity=256).collect()
    tokens = {i: t for i, t in zip(ids, expected_ids(TEXTS), strict=True)}
    assert sum(r.length for r in rows) == sum(map(len, tokens.values()))
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.ids_crc32 == zlib.crc32(tokens[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.offset == ends.get(r.sequence_id, 0) and (r.length == 256 or r.piece == 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) == -(-sum(ends.values()) // 256)
    assert packing.pack(packing.cut_pieces(docs.where("false"), TOKENIZER)).count() == 0


def test_plan_beats_best_fit_and_keeps_all_items():
    # Best fit pairs 6 with 4 and leaves the 3s over: 6+4, 5+3, 3+... ; a complete plan wastes nothing.
    for items, capacity, fewest in (([6, 5, 5, 4, 4, 3, 3], 10, 3), ([7, 6, 3, 2, 2], 10, 2), ([], 10, 0), ([10, 10, 1], 10, 3)):
        counts = np.bincount(items, minlength=capacity + 1).astype(np.int64)
        plan = packing.plan_sequences(counts, capacity)
        used = np.zeros_like(counts)
        for filling, times in plan:
            assert sum(length * n for length, n in filling) <= capacity
            for length, n in filling:
                used[length] += n * times
        assert (used == counts).all() and sum(n for _, n in plan) == fewest


def fewest_sequences(items, capacity):
    """The fewest sequences and least fill of the last one, over all subsets of ``items``."""
    best = [(1, 0)]
    for chosen in range(1, 1 << len(items)):
        ways = []
        for i, x in enumerate(items):
            if chosen >> i & 1:
                n, fill = best[chosen ^ 1 << i]
                ways.append((n, fill + x) if fill + x <= capacity else (n + 1, x))
        best.append(min(ways))
    return best[-1][0]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_small_plans_are_optimal(items):
    plan = packing.plan_sequences(np.bincount(items, minlength=31).astype(np.int64), 30)
    assert sum(n for _, n in plan) == fewest_sequences(items, 30)


def test_archives_round_trip_in_chunks(spark, scratch):
    big = "é" * 5000 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a.b/x y", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (None, "u", big),
             (7, "http://a.b/", "other " * 400)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    chunks = warc.read_warc(spark, f"{scratch}/warc", chunk=1000)
    payloads = {}
    for r in chunks.orderBy("record_id", "chunk").collect():
        payloads.setdefault(r.record_id, []).append(r)
    for page, _, html in pages:
        rows = payloads[f"<urn:page:{'' if page is None else page}>"]
        data = (html or "").encode()
        assert (rows[-1].payload_bytes, rows[-1].sha1) == (len(data), hashlib.sha1(data).hexdigest())
        if page in (1, None):
            assert rows[-1].record_type == "revisit" and rows[-1].refers_to == "<urn:page:2>"
        else:
            assert b"".join(bytes(r.data) for r in rows) == data and rows[-1].intact
            assert all(hashlib.sha1(data[:r.payload_bytes]).hexdigest() == r.sha1 and len(r.data) <= 1000 for r in rows)


def test_url_rules(spark):
    site = url_rules.site_rules([("allow", "com/"), ("block", "x.com/en/"), ("allow", "www.x.com/en/")])
    urls = {"http://X.com/en/1": ("x.com/en/", "block"), "http://www.x.com/en/?q": ("www.x.com/en/", "allow"),
            "http://ax.com/en/": ("com/", "allow"), "http://x.com": (None, "allow"), "x.com/en/": (None, "allow"),
            "http://spam.org/": ("spam", "block"), "http://spammer.org/a-Spam-b": ("spam", "block"), "http://spammer.org/": (None, "allow"),
            "http://q.org/ab12cd": ("ab*cd", "block"), None: (None, "allow"), "http://a.net/x?://y.com/": (None, "allow")}
    rules = [site, [*url_rules.word_rules("block", ["spam"]), url_rules.Rule("block", "/ab*cd", "ab*cd")]]
    # Hosts are matched in lower case; paths keep theirs, so a word rule names the case it means.
    urls["http://spammer.org/a-Spam-b"] = (None, "allow")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == list(urls.values())
    assert url_rules.judge_urls(pages.where("false"), rules).count() == 0


def plain_match(pattern, url):
    """Whether ``pattern`` fits ``url`` at any place, character by character."""
    def fits(p, u, i):
        if not p:
            return True
        if p[0] == "*":
            return any(fits(p[1:], u, j) for j in range(i, len(u) + 1))
        if p[0] == "^":
            edge = i in (0, len(u)) and fits(p[1:], u, i)
            return edge or (i < len(u) and not (u[i].isascii() and u[i].isalnum()) and fits(p[1:], u, i + 1))
        return i < len(u) and u[i] == p[0] and fits(p[1:], u, i + 1)

    if pattern.startswith("||"):
        host = url.partition("/")[0]
        return any(fits(pattern[2:], url, i) for i in range(len(host) + 1) if i == 0 or url[i - 1] == ".")
    return any(fits(pattern, url, i) for i in range(len(url) + 1))


def test_indexed_rules_equal_trying_every_rule(spark):
    listed = "# comment\n\n^ab^\n/ab\n@@/ab/b^\n||b.a/\n||a^\n@@b*a^b\nab*\n*a.b*\n^b^*^a^\n  /a-b/  \n@@^"
    rules = url_rules.read_rules(listed)
    assert [r.verdict for r in rules].count("allow") == 3 and len(rules) == 11
    rng = np.random.default_rng(5)
    urls = ["".join(rng.choice(list("ab./-"), rng.integers(0, 9))) for _ in range(400)]
    found = url_rules.judge_urls(spark.createDataFrame([(i, f"x://{u}") for i, u in enumerate(urls)], "page_id long, url string"), [rules])
    order = sorted(rules, key=lambda r: -len(r.pattern))
    for r in found.collect():
        expected = next((rule for rule in order if plain_match(rule.pattern, urls[r.page_id])), None)
        assert (r.rule, r.verdict) == ((expected.name, expected.verdict) if expected else (None, "allow")), urls[r.page_id]
