"""Text operators against plain versions on small made-up rows: nulls, blanks, ties, copies and extra columns."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlens.llm import (chat, decontamination, host_quality, licenses, mixing, near_duplicates, page_text,
                         quality_classifier, sharding, token_files)
from airlens.llm.queries import table
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "of", "Sea", "wind", "é", "stone,", "river", "old", "***", "night", "a", "Road."]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " \n\t", "one", texts[0], texts[0], texts[1] + " more", "x\n" * 30,
              "Text. All rights reserved. Licensed under CC BY-NC 4.0.", " ".join(words * 40)]
    return [(i, t, None, rng.choice(["a", "b", None]), None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_passages(spark, rows, documents, nothing):
    items = [(1, rows[3][1]), (2, "Sea wind"), (3, None), (None, "night a Road"), (4, rows[49][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r["overlap"] for r in decontamination.find_benchmark_passages(documents, benchmark).collect()}
    named = [("" if i is None else i, t) for i, t in items]
    for doc, text, *_ in rows:
        assert (found[doc]["n_words"], found[doc]["n_hit"], found[doc]["items"]) == plain.contamination(text, named)
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0


def test_benchmark_in_blocks(spark, rows, documents, monkeypatch):
    items = [(k, rows[k][1]) for k in range(0, 40, 3)] + [(90, "Sea wind"), (91, "the of"), (92, None)]
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    found = decontamination.find_benchmark_passages(
        documents.withColumn("digest", F.lit("x")), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == [*documents.columns, "digest", "overlap"]
    found = {r["doc_id"]: r["overlap"] for r in found.collect()}
    for doc, text, *_ in rows:
        assert (found[doc]["n_words"], found[doc]["n_hit"], found[doc]["items"]) == plain.contamination(text, items)


def test_quality_measures(rows, documents, nothing):
    found = {r["doc_id"]: r for r in host_quality.apply_quality_rules(documents).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {d: tuple(r[n] for n in names) for d, r in found.items()} == {d: plain.measures(t) for d, t, *_ in rows}
    assert host_quality.apply_quality_rules(nothing).count() == 0


def test_host_rate_is_shrunk(spark):
    failures = spark.createDataFrame(
        [("big", i < 80) for i in range(100)] + [("small", True)] + [("good", False)] * 100, "key string, failed boolean")
    rate = {r["key"]: r["rate"] for r in host_quality.host_rates(failures).collect()}
    assert rate["good"] < 0.1 < rate["big"] < rate["small"] < 1


def test_good_documents_of_small_hosts_are_kept(spark):
    good = "Ten plain words that stand here once and nothing more today"
    rows = [(k, "short" if k % 10 == 0 else good, f"h{k}") for k in range(1000)]
    small = [(1000, "short", "x"), (1001, "short", "x"), (1002, good, "x")]
    bad = [(2000 + k, "short" if k % 10 else good, "bad") for k in range(200)]
    for more in (small, bad):
        documents = spark.createDataFrame(rows + more, "doc_id long, text string, source string")
        kept = {r["doc_id"] for r in host_quality.apply_quality_rules(documents).where("kept").collect()}
        assert kept == {k for k, t, s in rows + more if t == good and s != "bad"}


def test_shards_match_the_mixture(documents, nothing):
    placed = sharding.interleave_shards(documents.union(documents), 4).collect()
    slots = [[r["slot"] for r in placed if r["shard"] == s] for s in range(4)]
    assert [sorted(s) for s in slots] == [list(range(25))] * 4
    for source in ("a", "b", None):
        counts = [sum(r["source"] == source for r in placed if r["shard"] == s) for s in range(4)]
        assert max(counts) - min(counts) <= 3
    assert sharding.interleave_shards(nothing, 4).count() == 0


def test_repeated_rows_are_spread_over_the_shards(spark):
    rows = spark.range(400).select((F.col("id") % 200).alias("doc_id"), F.lit("a").alias("source"), F.lit(1).alias("_n"))
    placed = sharding.interleave_shards(rows, 1).collect()
    slots = {}
    for r in placed:
        slots.setdefault(r["doc_id"], []).append(r["slot"])
    assert sorted(r["slot"] for r in placed) == list(range(400))
    assert np.median([abs(a - b) for a, b in slots.values()]) > 60


def test_columns_with_clashing_names_pass(documents):
    clashing = documents.selectExpr("*", "'x' AS target", "'y' AS copies", "'z' AS source_size", "'s' AS size")
    mixed = mixing.mix_sources(clashing, mixing.cycling_weights(clashing), mixing.word_count(clashing["text"]))
    placed = sharding.interleave_shards(mixed, 3)
    assert placed.where("target = 'x' AND copies = 'y' AND source_size = 'z' AND size = 's' AND mixture.copies >= 0").count() == 50


def test_near_duplicates(rows, documents, nothing):
    found = near_duplicates.near_duplicate_components(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == plain.components([r[:2] for r in rows])
    assert near_duplicates.near_duplicate_components(nothing).count() == 0


def test_near_duplicates_of_repeated_rows(spark):
    # Made-up words, chosen so that the first and last shingle of the middle text hash lowest.
    for k in range(10_000):
        words = [f"w{k}x{i}" for i in range(9)]
        hashes = [int(near_duplicates.shingles(" ".join(words[i:i + 5]))[0]) for i in range(4)]
        if max(hashes[0], hashes[3]) < min(hashes[1:3]):
            break
    texts = [(1, words[:8]), (2, words[:7]), (3, words[1:8]), (9, words)]
    rows = [(i, " ".join(t)) for i, t in texts] * 2
    # One id with two texts and a blank one joins what is like either of them.
    rows += [(20, "one text"), (21, "one text"), (21, "another text"), (22, "another text"), (22, ""), (23, "")]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted(
        [(i, 1) for i, _ in texts] * 2 + [(20, 20), (21, 20), (21, 20), (22, 20), (22, 20), (23, 23)])


def test_word_hashes_follow_words_only():
    same = [near_duplicates.word_hashes(t).tolist() for t in ("the Cat sat É", "  THE\tcat\n\x0bsat   É ")]
    assert same[0] == same[1] and len(set(same[0])) == 4
    assert near_duplicates.word_hashes("ab ba a b aa é É").tolist() != near_duplicates.word_hashes("ba ab a b aa é É").tolist()
    assert len(set(near_duplicates.word_hashes("ab ba a b aa é É").tolist())) == 7
    assert len(near_duplicates.shingles("a b c d e f " * 3)) == 6
    assert [len(near_duplicates.shingles(t)) for t in (None, "", " \t", "one", "one two")] == [0, 0, 0, 1, 1]


def test_licences(rows, documents):
    found = {r["doc_id"]: r["licences"] for r in licenses.scan_licences(documents).collect()}
    for doc, text, *_ in rows:
        n, places = plain.base_places(text)
        assert (found[doc]["n_words"], [(x["at"], x["label"]) for x in found[doc]["base"]]) == (n, places)
    assert [m["label"] for m in found[48]["matches"]] == ["cc-by-nc"]


def test_page_text_without_article_uses_the_host_template(spark):
    def page(body):
        return f"<nav>Home</nav><div class=x1>Welcome to the site</div><div id=b>{body}</div><form>Search</form>"
    pages = [("http://h/1", page("<p>One &amp; only<br>line <p>Two")), ("http://h/2", page("Three")),
             ("http://h/3", "<article><h1>T</h1><p>Body</p></article><footer>F</footer>"), (None, None), ("", "")]
    found = page_text.extract_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r["url"]: r["text"] for r in found} == {
        "http://h/1": "One & only line\nTwo", "http://h/2": "Three", "http://h/3": "T\nBody", None: "", "": ""}


def test_licence_versions(spark):
    gpl, apache = "Licensed under the GNU General Public License", "Licensed under the Apache License"
    texts = {f"{gpl}, version 2": "gpl-2.0", f"{gpl} v3.0 or later": "gpl-3.0", f"{gpl}.": "gpl", f"{gpl}, version 31": "gpl",
             f"{apache} 1.1": "apache-1.1", f"{apache}, Version 2.0 (the": "apache-2.0", f"{apache}": "apache"}
    found = licenses.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: [m["label"] for m in r["licences"]["matches"]] for r in found} == {t: [x] for t, x in texts.items()}


def _texts(spark, *pages):
    """The texts of made-up pages of one host."""
    rows = [(f"http://h/{k}", p) for k, p in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["url"])]


def test_page_template_decides_beside_article_marks(spark):
    body = ["The river rose over night and the old road was closed", "A new bridge opened after three years of work"]
    assert _texts(spark, *(f"<div id=story>{b}</div><article>Read {k}</article>" for k, b in enumerate(body))) == [
        f"{b}\nRead {k}" for k, b in enumerate(body)]
    assert _texts(spark, *(f"<article><div class=x>Write to us</div><p>{b}</p></article>" for b in body)) == body


def test_page_words_only_describe_the_article(spark):
    body = ["The river rose over night", "A new bridge opened"]
    for page in ("<body class='right-sidebar'><div>{}</div></body>", "<div class='content with-sidebar'>{}</div>",
                 "<article class='post category-social'>{}</article>", "<article><h2 id=related-work>{}</h2></article>"):
        assert _texts(spark, *map(page.format, body)) == body
        assert _texts(spark, page.format(body[0])) == body[:1]
    assert _texts(spark, *(f"<div class=ad>Buy {b} now</div><article>{b}</article>" for b in body)) == body


def test_page_goes_on_after_an_svg():
    for icon in ("<svg class='i'/>", "<svg>", "<svg><svg/><svg><text>x</text></svg></svg>"):
        assert [t for _, t in page_text.parse(f"<p>One {icon}two</p><p>Three")[1]] == ["One two", "Three"]
    assert [t for _, t in page_text.parse("<p>One<script/>two</p>")[1]] == ["One"]


def test_page_template_holds_unmarked_menus(spark):
    body = ["The river rose over night and the old road was closed", "A new bridge opened after three years of work"]
    page = "<div class=x1><p>Home<p>News</div><section><h1>{0}</h1><p>{0}</section><div class=x2>All rights reserved</div>"
    assert _texts(spark, *map(page.format, body)) == [f"{b}\n{b}" for b in body]


def test_deep_pages(spark):
    deep = "<div>" * 5000 + "<p>{}</p>" + "</div>" * 5000
    body = ["The river rose over night", "A new bridge opened"]
    assert _texts(spark, *map(deep.format, body), "<b>Short</b>") == [*body, "Short"]


def test_tree_matching():
    def tree(*nodes):
        return [[-1, ""], *map(list, nodes)]
    page = tree((0, "a"), (0, "b"), (0, "c"), (2, "x"), (2, "y"))
    assert page_text.match(page, page) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    # The heavier of two crossing pairs counts.
    turned = tree((0, "b"), (0, "a"), (1, "y"), (1, "x"))
    assert sorted(page_text.match(page, turned)) in ([(0, 0), (2, 1), (4, 4)], [(0, 0), (2, 1), (5, 3)])


def test_copied_article_is_no_template(spark):
    body = "The river rose over night and the old road was closed"
    found = _texts(spark, *(f"<div id=top>{menu}</div><div id=story>{body}</div>" for menu in ("Home", "Start")))
    assert found == [f"Home\n{body}", f"Start\n{body}"]


def test_token_segment_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 5000).astype(np.uint32)
    ids[::3] &= 255
    segment = token_files.Segment(token_files.pack(ids))
    places = np.array([0, 4999, 17, 511, 512, 513])
    assert (segment.take(places) == ids[places]).all()
    for start, end in ((0, 5000), (3, 3), (509, 1600), (4999, 5000)):
        assert (segment.slice(start, end) == ids[start:end]).all()


def test_token_ids_are_those_of_the_whole_text():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer, rng = token_files.PieceEncoder(path), Tokenizer.from_file(path), random.Random(4)
    parts = ["a", "Bc", " ", " ", "\n", ".", ",", "'s", "é", "1", "\r", "\t", "_", "中", "!", "\x85", "\0", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [" ".join(rng.choices(["river", "old,", "road.", "don't", "x\ny"], k=30)) for _ in range(200)]
    found = [x for k in range(0, len(texts), 100) for x in encoder.encode(texts[k:k + 100])]
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_chat_windows_hold_every_turn_once(spark):
    rng = random.Random(2)
    turns = [(1, k, rng.choice(["user", "assistant"]), "w " * rng.randint(0, 40) + "\\</turn>\n<turn x>\n")
             for k in range(1, 60)]
    turns += [(1, 0, "system", "Made-up rules"), (2, 0, None, None), (2, 1, "assistant", None)]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 100, 30)
    assert windows.where("conv_id = 1 and formatted like '<turn system>%'").count() == windows.where("conv_id = 1").count() > 5
    found = {r["conv_id"]: tuple(r)[1:5] for r in chat.conversation_digests(windows).collect()}
    assert found == {c: plain.conversation([t[2:] for t in sorted(turns, key=lambda t: t[:2]) if t[0] == c]) for c in (1, 2)}


def test_quality_classifier_on_held_out_rows(spark, mid_dir):
    documents, labels = table(spark, mid_dir, "documents"), table(spark, mid_dir, "labels")
    scored = quality_classifier.score_quality(documents, quality_classifier.train(documents, labels))
    held = scored.join(labels, "doc_id").where(quality_classifier.held_out(scored["doc_id"])).collect()
    assert sum((r["score"] >= 0.5) == (r["quality"] == 1) for r in held) > 0.95 * len(held)


def test_quality_classifier_learns_from_whole_texts(spark):
    # Made-up texts that are all alike for 30,000 characters and differ only later.
    rng = random.Random(3)
    same = "the old road by the river " * 1_200
    ends = [" ".join(rng.choices(["buy", "cheap", "pills", "now"] if k % 2 else ["stone", "wind", "sea", "night"], k=6_000))
            for k in range(60)]
    documents = spark.createDataFrame([(k, same + t) for k, t in enumerate(ends)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(60)], "doc_id long, quality int")
    scored = quality_classifier.score_quality(documents, quality_classifier.train(documents, labels)).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scored)


def test_mixture_meets_targets(spark, documents, nothing):
    weights = mixing.cycling_weights(documents)
    mixed = mixing.mix_sources(documents, weights, mixing.word_count(documents["text"])).collect()
    for source in ("a", "b", None):
        mine = [r for r in mixed if r["source"] == source]
        mix = [r["mixture"] for r in mine]
        assert abs(sum(m["copies"] * m["size"] for m in mix) - mix[0]["target"]) <= max(m["size"] for m in mix)
        assert max(m["copies"] for m in mix) <= 3
    assert mixing.mix_sources(nothing, mixing.cycling_weights(nothing), mixing.word_count(nothing["text"])).count() == 0


def test_water_filling_clamps_small_sources(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 100, 1), ("c", 1000, 2)], "key string, source_size long, weight int")
    assert {r["key"]: r["target"] for r in mixing.water_fill(sources).collect()} == {"a": 30.0, "b": 300.0, "c": 780.0}
