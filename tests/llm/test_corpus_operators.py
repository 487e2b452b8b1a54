"""Corpus operators against brute-force versions and exact round trips, on small rows built here.

All texts, credentials and insults below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import (decontamination, encoding, html_text, licenses, mixing, queries, secrets, simhash, token_counts,
                          token_shards, top_k, toxicity)
from starmart.llm.components import connected_components
from starmart.llm.encoding import Encoder

DOCS = "doc_id long, text string, source string, size string, row string"
WORDS = "red green blue stone river cloud tree house light wind sand rain".split()


def prose(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", ","]) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, empty and blank texts, repeats, one long text, column names that clash."""
    rows = [(1, prose(1, 40), "a", "x", "y"), (1, prose(1, 40), "a", "x", "y"), (2, None, "a", None, None),
            (3, "", None, None, None), (None, prose(2, 30), "b", None, None), (4, " \n\t ", "b", None, None),
            (5, prose(3, 30_000), "a", None, None), (6, prose(4, 25) + " end", "b", None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_passages_are_found_and_removed(spark, docs, nothing):
    passage = " ".join(prose(4, 25).split()[5:17])
    benchmark = spark.createDataFrame([("q1", passage.upper()), ("q2", None), (None, "")], "item_id string, text string")
    found = {(r["doc_id"], r["n_hit"]) for r in decontamination.find_passages(docs, benchmark).select(
        "row.doc_id", "found.n_hit").collect()}
    assert (6, 12) in found and (1, 0) in found and (2, 0) in found
    assert decontamination.remove_passages(docs, benchmark).count() == 7
    cut = decontamination.remove_passages(docs, benchmark, whole_documents=False)
    assert cut.columns == docs.columns and cut.count() == 8
    text = cut.where("doc_id = 6").first()["text"]
    assert text.startswith(" ".join(prose(4, 25).split()[:5])) and text.endswith("end") and passage not in text
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.remove_passages(docs, benchmark.where("false")).count() == 8


def test_large_benchmarks_are_scanned_in_blocks(spark, docs):
    benchmark = spark.createDataFrame([(str(n), prose(n, 25)) for n in range(1, 6)], "item_id string, text string")
    whole, parts = (decontamination.find_passages(docs, benchmark, block_bytes=size).select(
        "row.doc_id", "found.n_hit", decontamination.item_list(F.col("found"))).collect() for size in (1 << 20, 200))
    assert sorted(map(str, whole)) == sorted(map(str, parts)) and any(row["n_hit"] for row in whole)


def test_trie_links_equal_all_pairs():
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    near = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(30)}
    values = np.array(sorted(near), np.uint64)
    labels = simhash.trie_components(values, exact_bits=0 + 1, budget=3)
    expected = np.arange(len(values))
    for a, b in combinations(range(len(values)), 2):
        x = int(values[a]) ^ int(values[b])
        if x.bit_count() <= 3 and not x >> 63 and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected[expected == high] = low
    assert (labels == expected).all()


def test_near_duplicates_keep_one_of_each(docs, nothing):
    found = {r["doc_id"]: r["component"] for r in simhash.near_duplicates(docs).collect()}
    assert found[1] == 1 and found[2] == found[3] == found[4] == 2  # texts without words are linked
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "5", "6", "None"]
    assert simhash.near_duplicates(nothing).count() == 0 and simhash.one_of_each(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("left"), (F.col("id") - 1).alias("right"))
    found = connected_components(links).collect()
    assert len(found) == 200 and {row["component"] for row in found} == {0}


def test_mix_meets_its_targets(spark, nothing):
    rows = [(n, prose(n, 5 + n % 40), "abc"[n % 3] if n % 10 else None, None, None) for n in range(600)]
    table = spark.createDataFrame(rows, DOCS)
    chosen = mixing.mix(table, queries.three_one_two).collect()
    assert len(chosen) == 600 and all(0 <= r["copies"] <= 2 for r in chosen)
    by_target: dict[float, int] = {}
    for row in chosen:
        by_target[row["target"]] = by_target.get(row["target"], 0) + row["copies"] * row["size"]
    assert all(abs(taken - target) <= 10 for target, taken in by_target.items())
    assert sum(by_target) == pytest.approx(1.5 * sum(r["size"] for r in chosen))
    assert mixing.mixed(table, queries.three_one_two).count() == sum(r["copies"] for r in chosen)
    tilted = mixing.mix(table, queries.three_one_two, prior=F.when(F.col("doc_id") < 300, 4.0).otherwise(0.5)).collect()
    first, last = (sum(r["copies"] for r in tilted if (r["doc_id"] < 300) == side) for side in (True, False))
    assert first > last and all(abs(sum(r["rate"] * r["size"] for r in tilted if r["target"] == target) - target) < 0.01
                                for target in by_target)
    assert mixing.mix(nothing, queries.three_one_two).count() == 0


def test_encoder_equals_the_library():
    rng, encoder = random.Random(7), Encoder(queries.tokenizer_json())
    texts = ["", "a   b", "it's 'sure", "a<|endoftext|>b", "日本 ab", "a\n\n b", *(
        "".join(rng.choice("ab'sé×1 \n\t.%<日  ") for _ in range(rng.randint(1, 40))) for _ in range(500))]
    for text, ids in zip(texts, encoder.encode([text.encode() for text in texts])):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_re_pair_round_trip():
    rng = np.random.default_rng(3)
    tokens = np.concatenate([np.tile(rng.integers(0, 50, 6), 40), rng.integers(0, 9, 500), np.zeros(300)]).astype(np.uint32)
    starts = np.array([0, 100, 101, 700])
    base, rules, lengths, symbols, first = token_shards.compress(tokens, starts)
    assert len(symbols) < len(tokens) / 2
    bounds = [*first, len(symbols)]
    for at, (start, stop) in enumerate(zip(starts, [*starts[1:], len(tokens)])):
        part = symbols[bounds[at]:bounds[at + 1]]
        assert (token_shards.expand(part, base, rules) == tokens[start:stop]).all()
        assert token_shards.token_at(stop - start - 1, part, base, rules, lengths) == tokens[stop - 1]


@pytest.mark.parametrize("seed", range(6))
def test_re_pair_leaves_no_frequent_pair(seed):
    rng = np.random.default_rng(seed)
    passage = rng.integers(0, 5000, 300)
    parts = [passage if rng.random() < 0.3 else rng.zipf(1.3, rng.integers(1, 400)) % 5000 for _ in range(200)]
    parts += [np.zeros(1, int), np.full(777, 3), np.tile([1, 2], 99)]
    tokens = np.concatenate(parts).astype(np.uint32)
    sizes = np.array([len(part) for part in parts])
    base, rules, lengths, symbols, first = token_shards.compress(tokens, np.cumsum(sizes) - sizes)
    assert (token_shards.expand_all(symbols, base, rules, lengths) == tokens).all()
    assert (token_shards.expand(symbols, base, rules) == tokens).all()
    pairs = np.stack((symbols[:-1], symbols[1:]), 1)[~np.isin(np.arange(1, len(symbols)), first)]
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < token_shards.LEAST_COUNT


def test_pairs_inside_words_are_replaced_once_for_all_their_places():
    rng = np.random.default_rng(5)
    sizes = np.append(1, rng.integers(1, 7, 800))
    tokens = np.append(0, rng.integers(1, 40, sizes.sum() - 1)).astype(np.uint32)
    words = rng.zipf(1.2, 20_000) % len(sizes)
    words[-1] = 0
    starts = np.append(0, np.flatnonzero(words == 0)[:-1] + 1)
    base, rules, lengths, symbols, first = token_shards.compress_words(tokens, sizes, words, starts)
    places = np.cumsum(sizes) - sizes
    expected = np.concatenate([tokens[places[word]:places[word] + sizes[word]] for word in words])
    assert (token_shards.expand_all(symbols, base, rules, lengths) == expected).all() and len(first) == len(starts)
    pairs = np.stack((symbols[:-1], symbols[1:]), 1)[~np.isin(np.arange(1, len(symbols)), first)]
    assert np.unique(pairs, axis=0, return_counts=True)[1].max() < token_shards.LEAST_COUNT


def test_a_full_cache_keeps_repeated_pieces(monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_PIECES", 10)
    encoder = Encoder(queries.tokenizer_json())
    for turn in range(9):
        text = f"again {' '.join(f'{word}{chr(97 + turn)}' for word in WORDS)}"
        assert encoder.encode([text.encode()])[0].tolist() == encoder.whole(text.encode()).tolist()
        assert turn == 0 or b"again" in encoder.known
    encoder.encode([b"again"])
    assert b"again" in encoder.known and len(encoder.known) <= 10


def test_token_shards_round_trip(spark, docs, scratch_dir):
    token_shards.write_shards(docs, queries.tokenizer_json(), f"{scratch_dir}/shards")
    found = token_shards.read_shards(spark, f"{scratch_dir}/shards").orderBy("start").collect()
    encoder = Encoder(queries.tokenizer_json())
    assert [r["doc_id"] for r in found] == [None, 1, 1, 2, 3, 4, 5, 6]
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(r["ids"] == [*encoder.whole(texts[r["doc_id"]].encode()).tolist(), 0] for r in found)


def test_a_frequent_key_is_dealt_over_many_tasks(spark, scratch_dir):
    rows = spark.range(400).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_shards.write_shards(rows, queries.tokenizer_json(), f"{scratch_dir}/shards")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [len(r["doc_ids"]) for r in spark.read.parquet(f"{scratch_dir}/shards").collect()]
    assert sum(sizes) == 400 and max(sizes) < 200


def test_separator_scan_stitches_blocks(spark):
    ids = [1, 2, 9, 9, 3, 4, 5, 6, 7, 9, 8]  # separator 9, blocks of three
    blocks = [("f", at // 3, np.array(ids[at:at + 3], "<u2").tobytes()) for at in range(0, len(ids), 3)]
    table = spark.createDataFrame([*blocks, ("g", 0, b""), ("h", 0, None)], "file string, block long, ids binary")
    found = token_counts.document_tokens(table, 9).orderBy("document").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 5, True), (3, 10, 1, False)]


def test_token_files_beyond_two_gib_are_read_in_blocks(spark, scratch_dir):
    with open(f"{scratch_dir}/a b.bin", "wb") as file:  # a hole of zeros takes no disk
        for place in (5, 1_200_000_000):
            file.seek(2 * place)
            file.write(b"\x09\x00\x01\x00")
    with open(f"{scratch_dir}/small.bin", "wb") as file:
        file.write(np.array([1, 9, 2], "<u2").tobytes())
    blocks = token_counts.read_blocks(spark, scratch_dir)
    found = token_counts.document_tokens(blocks, 9).orderBy("file", "document").collect()
    assert [tuple(r)[1:] for r in found] == [(0, 0, 5, True), (1, 6, 1_199_999_994, True), (2, 1_200_000_001, 1, False),
                                             (0, 0, 1, True), (1, 2, 1, False)]


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(n, rng.normal(size=4).tolist()) for n in range(300)] + [
        (300, None), (301, [1.0, None, 2.0, 3.0]), (302, [float("nan")] * 4), (303, []), (None, [1.0] * 4), (304, [0.5] * 4)]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5)
    vectors = {key: np.floor(np.array(x) * 1024) for key, x in rows if key is not None and (key < 300 or key == 304)}
    expected = set()
    for query in range(0, 300, 50):
        best = sorted((-int(vectors[query] @ x), key) for key, x in vectors.items() if key != query)[:5]
        expected |= {(query, rank + 1, key, -score) for rank, (score, key) in enumerate(best)}
    assert {tuple(row) for row in found.collect()} == expected


def test_main_text_drops_templates(spark):
    page = ('<html><body><div class="x7">Site of {0} <a href="/">Home</a></div><div><h1>Title {1}</h1><p>Body &amp;\n {1}<p>Same'
            '</div><aside>more</aside><form>ask</form><div class="reader comments">nice</div><footer>end')
    rows = [(n, "http://h.example/%d" % n, page.format("h", n), "x") for n in range(6)] + [
        (7, "http://one.example/", "<nav>a</nav><article><h1>T</h1><p>x<br>y</p><script>1</script></article>", "x"), (8, None, None, "x"),
        (9, "http://h.example/9", "", "x")]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).select("row.page_id", "text").collect()}
    assert found[3].startswith("Title 3\nBody & 3") and "Site" not in found[3] and "nice" not in found[3]
    assert found[7] == "T\nx y" and found[8] == found[9] == ""


@pytest.mark.parametrize("page", [
    '<div class="content-sidebar-wrap"><article><p>Body</p></article><div class="sidebar">x</div></div>',
    '<article class="post comments-open"><p>Body</p><div class="comments"><article class="comment">x</article></div></article>',
    '<form><nav>x</nav><div><p>Body</p></div></form>', '<form>Body<br></form>', '<div class="widget"><main>Body</main></div><p>x</p>',
    '<div class="content-sidebar-wrap"><p>Body</p></div><div class="ad">x</div>'])
def test_wrappers_keep_the_article(page):
    assert html_text.Page(page).text() == "Body"


def test_templates_inside_articles_go(spark):
    page = "<article><h1>Title {0}</h1><p>Body {0}</p><h2>Read on</h2><ul><li>Home<li>News</ul><p>All rights reserved.</p></article>"
    rows = [(f"http://h.example/{n}", page.format(n)) for n in range(8)] + [("http://h.example/copy", page.format(1))] * 9
    found = html_text.main_text(spark.createDataFrame(rows, "url string, html string")).select("text").distinct().collect()
    assert {r["text"] for r in found} == {f"Title {n}\nBody {n}" for n in range(8)}


def test_repeated_headings_and_paragraphs_stay(spark):
    page = "<div>Site of h</div><div><h2>{}</h2><p>Body {}</p><p>{}</p></div>"
    rows = [(n, f"http://h.example/{n}", page.format("Background" if n % 2 else f"Part {n}", n, "As said." if n % 3 else f"End {n}"))
            for n in range(20)] + [(n, f"http://small.example/{n}", f"<div>Site of s</div><p>Body {n}</p>") for n in range(30, 33)]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).select("row.page_id", "text").collect()}
    assert found[1] == "Background\nBody 1\nAs said." and found[6] == "Part 6\nBody 6\nEnd 6" and found[31] == "Body 31"


def test_licenses_are_aligned(spark, docs):
    text = f"{prose(8, 30)} Released under the MIT  license. {prose(9, 30)}"
    more = spark.createDataFrame([(9, text, None, None, None)], DOCS)
    found = licenses.find_licenses(docs.unionByName(more), licenses.templates()).collect()
    assert [(r["doc_id"], r["license"], r["coverage"], r["start"], r["stop"]) for r in found] == [(9, "MIT", 1.0, 30, 35)]
    long = licenses.templates()["ISC"].replace("copy, modify,", "copy, change or modify,")
    index = licenses.Index(licenses.templates())
    match = index.scan(long.encode(), 0.8)[0]
    assert match["license"] == "ISC" and match["coverage"] > 0.95


def test_full_texts_and_variants_are_told_apart():
    texts = licenses.templates()
    index = licenses.Index(texts)
    for name, text in texts.items():
        changed = f"{prose(1, 50)} {text.replace('COPYRIGHT HOLDERS', 'PEOPLE OF THE PROJECT')} {prose(2, 50)}"
        found = index.scan(changed.encode(), 0.8)
        assert [match["license"] for match in found] == [name.split("#")[0]], name
        assert found[0]["coverage"] > 0.95 and abs(found[0]["stop"] - found[0]["start"] - len(index.words[name])) < 20


def test_toxicity_learns_from_labels(spark, nothing):
    rows = [(n, prose(n, 60) + (" zorgul" + "aeiou"[n % 5] if n % 4 == 0 else ""), None, None, None) for n in range(400)]
    table = spark.createDataFrame(rows, DOCS)
    labels = table.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(table, labels)
    right = [(model.score(text) >= 0.5) == (key % 4 == 0) for key, text, *_ in rows if key >= 300]
    assert sum(right) >= 95
    plain = toxicity.fit(nothing, labels.where("false"))
    assert plain.score("you idiot") >= 0.5 > plain.score("a tree") and plain.score(None) < 0.5
    assert toxicity.without_toxic(table, model).columns == table.columns


def test_parts_of_an_article_stay(spark):
    parts = ['<h2 id="related-work">Related</h2>', '<h2 id="search">Search</h2>', '<section id="notice-period"><p>Notice #</p></section>',
             '<table class="menu-prices"><tr><td>Prices #</td></tr></table>', "<h2>Summary</h2>"]
    html = ("<body><nav>Menu</nav><article><h1>Title #</h1>" + "".join(parts) + "<p>Some words #</p>"
            '<div class="share-buttons">Share</div><section class="related"><p>More</p></section></article></body>')
    rows = [(n, f"https://example.com/{n}", html.replace("#", str(n))) for n in range(3)]
    # Three pages of a host with one heading in common.
    rows += [(n, f"https://other.example.com/{n}", f"<article><h2>Summary</h2><p>Words {n}</p></article>") for n in range(10, 13)]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select(
        "row.page_id", "text").collect()}
    assert found[10] == "Summary\nWords 10"
    assert "Share" not in found[0] and "More" not in found[0] and "Menu" not in found[0]
    assert found[0] == "Title 0\nRelated\nSearch\nNotice 0\nPrices 0\nSummary\nSome words 0"


def test_secret_scan_of_nothing(spark, docs, nothing):
    findings = docs.select("text", F.lit(1).alias("is_secret"))
    assert secrets.train(findings.where("false")) is None
    assert secrets.find_secrets(nothing, None).count() == 0
    key = spark.createDataFrame([(1, "key = " + "a1b2c3d4" * 4)], "doc_id long, text string")
    assert [(r["probability"], r["is_secret"]) for r in secrets.find_secrets(key, None).collect()] == [(None, None)]


def test_secret_forest_drops_checksums(spark, docs):
    code = lambda n: "%040x" % (random.Random(n).getrandbits(160))  # made-up 40-digit strings
    findings = spark.createDataFrame([(f'{prose(n, 3)} token = "{code(n)}"', 1) if n % 2 else (f"{prose(n, 3)} commit {code(n)}", 0)
                                      for n in range(200)], "text string, is_secret int")
    forest = secrets.train(findings)
    rows = [(20, f'so token = "{code(-1)}" ok', None, None, None), (21, f"see commit {code(-2)} ok", None, None, None)]
    found = secrets.find_secrets(docs.unionByName(spark.createDataFrame(rows, DOCS)), forest).collect()
    assert {(r["doc_id"], r["is_secret"]) for r in found} == {(20, True), (21, False)}


def test_secrets_beside_an_at_sign_are_found(spark):
    code = lambda n: "%040x" % (random.Random(n).getrandbits(160))  # made-up 40-digit strings
    forms = [("token = {}", 1), ("postgres://app:{}@db.example.com/main", 1), ('{{"mail":"a@example.com","token":"{}"}}', 1),
             ("commit {}", 0), ('{{"mail":"a@example.com","commit":"{}"}}', 0)]
    findings = spark.createDataFrame([(form.format(code(n)), label) for n in range(300) for form, label in [forms[n % 5]]],
                                     "text string, is_secret int")
    rows = [(1, f"clone https://bot:{code(-1)}@git.example.com/a.git"), (2, f"https://{code(-2)}@git.example.com/a.git"),
            (3, f'{{"id":7,"commit":"{code(-3)}","mail":"b@example.com","token":"{code(-4)}"}}'),
            (4, "write to first.last.name.1234567@mail.example-1234567.com")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), secrets.train(findings)).collect()
    named = {hashlib.sha256(code(-n).encode()).hexdigest(): n for n in range(1, 5)}
    verdicts = {named[r["candidate_sha256"]]: r["is_secret"] for r in found if r["candidate_sha256"] in named}
    assert verdicts == {1: True, 2: True, 3: False, 4: True} and not any(r["doc_id"] == 4 for r in found)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_contaminated_documents_equal_brute_force(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda text: word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    windows = set()
    for row in spark.read.parquet(f"{path}/benchmark.parquet").collect():
        words = split(row["text"])
        windows |= {tuple(words[at:at + 10]) for at in range(max(1, len(words) - 9)) if words}
    expected = []
    for row in spark.read.parquet(f"{path}/documents.parquet").collect():
        words, hit = split(row["text"]), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
        expected.append(str((row["doc_id"], len(words), len(hit))))
    found = queries.contaminated_documents(spark, path).select("doc_id", "n_words", "n_hit").collect()
    assert sorted(str(tuple(row)) for row in found) == sorted(expected)
