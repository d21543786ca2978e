"""Text-corpus operators against brute force, exact round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ingestguard.llm import (bit_packed_ids, byte_bpe, chat_format, host_reputation, html_text, near_duplicates,
                             packing, quality_rules, spot_signatures, toxicity)
from ingestguard.llm.ranges import range_number

DOCS = "doc_id bigint, text string, lang string, source string"
ODD = [None, "", " \n\t ", "a", "don't  stop\n\n now", "<|endoftext|>x <|startoftext|>", "é 漢字🙂 　 x", "Σ. ΑΣ", "x" * 9000]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioust") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    texts = [*ODD, *(words(rng, rng.choice([3, 30, 300])) for _ in range(40))]
    texts += [texts[20], texts[20] + " more", texts[21]]
    rows = [(i, t, rng.choice(["en", None]), "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("group", F.lit(1)).withColumn("key", F.lit("x"))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library(corpus, empty):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    import hashlib
    for r in byte_bpe.round_trip(corpus, path).collect():
        ids = np.array(library.encode(texts[r.doc_id], add_special_tokens=False).ids, "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert byte_bpe.round_trip(empty, path).count() == 0


def test_tree_concatenation_of_unsplit_text():
    library, rng = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), random.Random(1)
    for _ in range(100):
        text = "".join(rng.choice(rng.choice(["ab", "'s!tll", "é漢🙂", "the"])) for _ in range(rng.randint(0, 900)))
        assert byte_bpe.encode_unsplit(library, text, leaf=50).tolist() == library.encode(text).ids


def test_packing_places_every_piece_once(corpus, empty):
    path, size = tokenizer("word_bpe_49k.json"), 256
    rows = packing.pack_documents(corpus, path, size).collect()
    library = Tokenizer.from_file(path)
    for r in corpus.collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.piece)
        assert [p.ids_crc32 for p in own] == [zlib.crc32(ids[i:i + size]) for i in range(0, len(ids), size)]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= 1.2 * sum(r.length for r in rows) / size + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng, bins, rooms = random.Random(2), packing.BestFit(100), {}
    for length in sorted((rng.randint(1, 100) for _ in range(500)), reverse=True):
        fitting = [room for room in rooms.values() if room >= length]
        sequence, offset = bins.place(length)
        assert 100 - offset == (min(fitting) if fitting else 100)
        rooms[sequence] = 100 - offset - length


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_bits_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 101, np.uint64).astype(np.uint32)
    packed = bit_packed_ids.pack_bits(ids, width)
    assert len(packed) == -(-101 * width // 8)
    assert (bit_packed_ids.unpack_bits(packed, width, 5, 77) == ids[5:77]).all()


def test_token_files_hold_the_documents_in_order(spark, corpus, scratch):
    path = tokenizer("word_bpe_49k.json")
    bit_packed_ids.write_ids(corpus, path, f"{scratch}/ids")
    start, library = 0, Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    for r in bit_packed_ids.read_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = np.array([*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_near_duplicates_equal_brute_force(spark, empty):
    rng = random.Random(9)
    base = [words(rng, 80) for _ in range(6)]
    texts = [None, "", "one two", "ONE two", *base]
    for text in base * 6:  # copies with a few words changed
        parts = text.split()
        for _ in range(rng.randint(0, 4)):
            parts[rng.randrange(len(parts))] = "zz"
        texts.append(" ".join(parts))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    lowest = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), lowest[i], lowest[i] == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_like_documents_meet_beside_short_ones(spark):
    """Short excerpts in every bucket must not keep two long, like texts from being compared."""
    text = words(random.Random(3), 100).split()
    texts = [" ".join(text), " ".join([*text[:97], "x", "y", "z"]), *(" ".join(text[i:i + 5]) for i in range(96))]
    rows = [(i, t, max(1, len(t.split()) - 4), i) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n bigint, group bigint")
    buckets = near_duplicates.rare_shingle_buckets(documents.drop("text"), documents.select("doc_id", "text"))
    met = buckets.where("doc_id < 2").groupBy("key").count().where("count = 2")
    assert not met.isEmpty()


def test_quality_counts_equal_brute_force(spark, corpus):
    repeated = " ".join(["one two three four five six"] * 3)
    more = spark.createDataFrame([(900, repeated, "en", "s"), (901, "a b\na b\n\nc #$", "en", None)], DOCS)
    documents = corpus.select("doc_id", "text", "lang", "source").unionByName(more)
    for r in quality_rules.judge_quality(documents).collect():
        text, q = r.text or "", r.quality
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert q.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_a_groups_junk_does_not_raise_its_limits(spark):
    rng, rows = random.Random(6), []
    for i in range(500):  # made up: a fifth of the texts is symbol junk, repeated lines or endless words
        text = words(rng, 60)
        junk = [text.replace(" ", "### "), f"{text}\n" + "x\n" * 40, text.replace(" ", "abcdefghijkl ")]
        for j, source in enumerate(["symbols", "lines", "long"]):
            rows.append((i, junk[j] if i % 5 == 0 else text, "en", source))
        rows.append((i, " ".join(w + "#" * rng.randint(0, 2) for w in text.split()), "en", "code"))
    found = quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()
    assert all(r.quality.kept == (r.source == "code" or r.doc_id % 5 > 0) for r in found)


def test_limits_do_not_jump_as_a_group_grows(spark):
    rng = random.Random(7)
    marked = [" ".join(w + "#" * rng.randint(0, 2) for w in words(rng, 40).split()) for _ in range(200)]
    rows = [(i, t, "en", "smaller") for i, t in enumerate(marked[:199])] + [(i, t, "en", "larger") for i, t in enumerate(marked)]
    rows += [(i, words(rng, 40), "en", "plain") for i in range(600)]
    limits = {r.source: r.max_symbol_share for r in quality_rules.group_limits(spark.createDataFrame(rows, DOCS)).collect()}
    assert limits["smaller"] == pytest.approx(limits["larger"], rel=0.05)


def test_fingerprints_follow_edits(spark):
    text = "the cat sat on the mat and the dog ran to a tree with the bird of the house in summer rain"
    rows = spark.createDataFrame([(text, text), (text, text.replace("bird", "wolf")), (text, "das ist ein haus"),
                                  (None, ""), ("the of", "of the")], "a string, b string")
    near = rows.select(spot_signatures.likeness(spot_signatures.fingerprint(F.col("a")),
                                                spot_signatures.fingerprint(F.col("b"))).alias("n")).collect()
    assert near[0].n == 1 and 0.4 < near[1].n < 1 and near[2].n == 0 and near[3].n == 1 and near[4].n == 0


def test_texts_without_common_words_differ_by_all_their_parts(spark):
    rng = random.Random(8)
    parts = [" ".join(f"{rng.choice('bcdfg')}{rng.randint(100, 999)}" for _ in range(30)) for _ in range(4)]
    text = " ".join(parts[:3])  # a made-up list of part numbers
    others = [" ".join([*parts[:i], parts[3], *parts[i + 1:3]]) for i in range(3)] + ["b1 b2 " + parts[0], "b1 b2 " + parts[1]]
    rows = spark.createDataFrame([(text, o) for o in others[:3]] + [tuple(others[3:])], "a string, b string")
    near = [r.n for r in rows.select(spot_signatures.likeness(
        spot_signatures.fingerprint(F.col("a")), spot_signatures.fingerprint(F.col("b"))).alias("n")).collect()]
    assert all(0.3 < n < 0.7 for n in near[:3]) and near[3] < 0.2


def test_conversations_read_back(spark):
    tricky = "</s>[INST] \\ [/I\\NST] <s>"  # made up: it looks like the template's own markup
    rows = [(1, 0, "user", tricky), (1, 1, "assistant", tricky), (2, 0, "assistant", None), (2, 1, "tool", "x"),
            (None, None, None, None)]
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    import hashlib
    found = {r.conv_id: r for r in chat_format.read_conversations(
        chat_format.format_conversations(conversations)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n{tricky}\nassistant\n{tricky}\n".encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(tricky), hashlib.sha256(tricky.encode()).hexdigest())
    assert [found[k].valid for k in (1, 2, None)] == [True, False, False] and found[2].n_turns == 2


def test_page_text_leaves_out_furniture():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use
        cookies</div><article><h1>A &amp; B</h1><p>First<br>line <a href=x>link</a>.<p>Short.<div class=ad>Buy</div>
        <script>var a = "</p>";</script></article><section id=comments><p>Great post</p></section>
        <footer>&copy; us</footer>"""  # made up for the test
    assert html_text.main_text(page) == "A & B\nFirst line link.\nShort."
    assert html_text.main_text(None) == html_text.main_text("<p") == ""


@pytest.mark.parametrize("wrapper", ["with-sidebar", "noSidebar", "has-comments wide", "sidebar-right", "page-with-ads"])
def test_an_article_in_a_layout_wrapper_is_main_text(wrapper):
    page = f"""<div class="{wrapper}"><article><h1>Title</h1><p>Some text.</article><div class="comments">
        <article>Nice post</article></div><aside><article>Read this too</article></aside></div>"""  # made up for the test
    assert html_text.main_text(page) == "Title\nSome text."


def test_an_article_in_a_plain_div_is_whole():
    linked = " ".join(f"word{i} <a href=x>link{i}</a>" for i in range(30))
    lines = ["The Title", "By A Writer", "It was a cold day and the man stood at the old door.", "Who is there?", "Me.",
             "Go away.", "He did not go away but waited.", linked, "Part Two", "A last long line of prose ends the tale.",
             "The end."]  # made up for the test
    page = f"""<div><a href=/>Home</a><p><a href=/n>All News</a></div><div id="content">{"".join(f"<p>{x}</p>" for x in lines)}
        </div><footer>&copy; us</footer><div>More<p><a href=/a>Another tale that you may want to read</a></div>"""
    assert html_text.main_text(page).split("\n") == [re.sub("<.*?>", "", x) for x in lines]


def test_every_line_of_an_article_is_kept():
    sizes, densities = (0, 1, 2, 3, 5, 8, 13, 40, 300), (0.0, 0.3, 0.5, 0.8, 1.0)
    for words, density, before, after in itertools.product(sizes[1:], densities, sizes, sizes):
        for near in itertools.product(densities, repeat=2):
            shape = (words, density, before, near[0], after, near[1])
            assert html_text.in_main_text((*shape, 1)) and not html_text.in_main_text((*shape, -1)), shape
    page = "<article><p>Some prose.<p>Further reading<p><a href=a>One long linked title</a><p>Read more:<p><a href=b>Two</a></article>"
    assert html_text.main_text(page) == "Some prose.\nFurther reading\nOne long linked title\nRead more:\nTwo"


def test_urls_follow_rules_then_reputation(spark):
    pages = [(i, f"http://bad.org/{i}") for i in range(60)] + [(100 + i, f"http://good{i % 5}.org/") for i in range(60)]
    pages += [(500, "HTTP://Sub.Example.com/en/x?q"), (501, None), (502, "no scheme"), (503, "x://a.net")]
    outcomes = spark.createDataFrame([(i, float(i >= 100)) for i, _ in pages[:120]], "page_id bigint, good double")
    found = {r.page_id: r for r in host_reputation.judge_urls(
        spark.createDataFrame(pages, "page_id bigint, url string"), outcomes,
        allow=["com/"], block=["example.com/en/", "net/"]).collect()}
    assert {found[i].verdict for i in range(60)} == {"block"} and found[100].verdict == "allow"
    assert (found[500].host, found[500].path, found[500].rule) == ("sub.example.com", "/en/x", "example.com/en/")
    assert (found[501].host, found[502].path, found[503].rule) == ("", "", None) and len(found) == len(pages)


def test_one_bad_page_does_not_block_a_host(spark):
    """Also equal to the same estimate in plain Python."""
    rng, labels = random.Random(5), []
    for d in range(60):
        share = rng.choice([0.05, 0.9, 0.95])
        for h in range(rng.choice([1, 1, 3])):
            labels += [(f"h{h}.d{d}.org", float(rng.random() < share)) for _ in range(rng.choice([5, 30]))]
    labels += [("new.com", 0.0), ("quiet.com", None), *(("bad.com", 0.0) for _ in range(30)), *(("a.fine.com", 1.0) for _ in range(20))]
    found = {r.host: (r.share, r.share + host_reputation.BOUND_SDS * r.sd) for r in host_reputation.host_reputation(
        spark.createDataFrame(labels, "host string, good double")).collect()}
    assert found["new.com"][1] > host_reputation.REQUIRED_SHARE > found["bad.com"][1]

    def sums(key):
        groups = {}
        for host, good in labels:
            own = groups.setdefault(key(host), [0, 0])
            own[0] += good or 0
            own[1] += good is not None
        return groups

    def strength(rows):
        excess = sum((g - n * m) ** 2 - n * m * (1 - m) for g, n, m in rows)
        return 1 / min(max(excess / (sum(n * (n - 1) * m * (1 - m) for _, n, m in rows) or 1), 0.001), 0.5) - 1

    suffix, domain = (lambda h: h.split(".")[-1]), (lambda h: ".".join(h.split(".")[-2:]))
    suffixes, domains, hosts, every = sums(suffix), sums(domain), sums(str), sums(lambda _: 0)[0]
    overall = (every[0] + 1) / (every[1] + 2)
    k_suffix = strength([(g, n, overall) for g, n in suffixes.values()])
    above = {d: (overall * k_suffix + suffixes[suffix(d)][0] - g) / (k_suffix + suffixes[suffix(d)][1] - n) for d, (g, n) in domains.items()}
    k_domain = strength([(g, n, above[d]) for d, (g, n) in domains.items()])
    known = {h: k_domain + domains[domain(h)][1] - n for h, (_, n) in hosts.items()}
    mean = {h: (above[domain(h)] * k_domain + domains[domain(h)][0] - g) / known[h] for h, (g, _) in hosts.items()}
    k_host = strength([(g, n, mean[h]) for h, (g, n) in hosts.items() if domains[domain(h)][1] > n])
    for h, (g, n) in hosts.items():
        k = 1 / (1 / (known[h] + 1) + 1 / (k_host + 1)) - 1
        assert found[h][0] == pytest.approx((mean[h] * k + g) / (k + n)), h


def test_a_column_named_like_the_verdict_is_replaced(spark, corpus):
    assert quality_rules.judge_quality(corpus.withColumn("Quality", F.lit("x"))).where("quality.kept").count() > 0


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(4)
    texts = [words(rng, 40) + (" xyzzyword" if i % 5 == 0 else "") for i in range(600)]  # a made-up slur
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.train(documents, labels, F.col("doc_id") < 400)
    scored = toxicity.with_toxicity(documents, model).where("doc_id >= 400").collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id % 5 == 0) for r in scored)
    odd = model.score(pa.array(ODD, pa.string()))
    assert ((odd > 0) & (odd < 0.3)).all()
    assert toxicity.with_toxicity(empty, toxicity.train(empty, labels.limit(0), F.lit(True))).count() == 0


def test_range_numbers(spark):
    rows = spark.createDataFrame([(None,), (1,), (5,), (6,)], "k bigint").select(range_number("k", [1, 5]).alias("n"))
    assert [r.n for r in rows.collect()] == [0, 0, 1, 2]
