"""The text operators on small rows, compared with plain Python over the same rows."""

import hashlib
import math
import re
import textwrap
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lexlink.llm import (decontaminate, exact_dedup, html_text, license_scan, packing, repeated_text, simhash,
                         toxicity, url_rules, warc)
from lexlink.llm.columns import word_count

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _docs(spark, texts, first=0):
    """Documents with extra columns named like those the operators add."""
    rows = [(first + i, t, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, toxicity double")


def _sentence(seed, n):
    """``n`` invented words that depend on ``seed``."""
    return " ".join(f"w{xxhash.xxh32_intdigest(f'{seed}-{i}') % 5000}" for i in range(n))


# --- exact duplicates --------------------------------------------------------------------------------

@pytest.mark.parametrize("support", [0.2, 0.001])
def test_largest_id_of_equal_texts_stays(spark, support):
    texts = ["a"] * 20 + ["b", "b", None, "", "A", "a ", "c"]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(_docs(spark, texts), support=support).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        same = groups[t or ""]
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), hashlib.sha256((t or "").encode()).hexdigest())


def test_rows_without_id_and_empty_tables_survive_exact_dedup(spark):
    rows = [(None, "a", 1), (3, "a", 2), (4, "a", 3), (4, "a", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long")
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns or set(left.columns) == set(docs.columns)
    assert sorted(r.keep_id for r in left.collect()) == [1, 3, 4]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_a_text_stays_when_another_with_its_id_is_dropped(spark):
    same, other = _sentence(1, 40), _sentence(2, 40)
    docs = spark.createDataFrame([(5, same), (9, same), (5, other)], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_duplicates(docs).collect())) == [(5, other), (9, same)]
    docs = spark.createDataFrame([(5, same), (3, same), (5, other)], "doc_id long, text string")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [(3, same), (5, other)]


# --- url rules ---------------------------------------------------------------------------------------

def test_longest_rule_decides(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/a", "allow"),
             ("example.org", "/es/ab/", "block"), ("com", "", "block"), ("com", "", "allow"), (None, "/", "block")]
    urls = ["http://example.org/es/abc", "http://www.Example.ORG/es/ab/c?x", "https://example.org/es/b#/es/a", "x://org/",
            "http://notexample.org/es/", "http://a.com", "http://com.example/", "http://example.org", "no url", "", None,
            "http://example.org/es/abc", "http:///es/", "http://x.org./"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, table, splits=3).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        m = re.match("(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (_lower(m[1]), m[2]) if m else ("", "")
        fits = [(h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: (len(f[0]), f[1]), default=(None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


# --- licences ----------------------------------------------------------------------------------------

def test_phrases_are_counted_where_their_words_stand_together(spark):
    texts = ["The MIT License. mit-license! MITlicense", "cc by CC\nBY cc x by", "GNU general public", None, "", "É cc by"]
    got = {r.doc_id: r for r in license_scan.scan_licenses(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(_lower(text))
        at = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in at]
        assert tuple(got[i])[1:6] == (len(words), len(at), min(starts, default=None), max(starts, default=None),
                                      ",".join(sorted({label for _, label in at})))


def _blocks(texts, templates, containment):
    """(text, template, shared, start) of the fullest block around each rare word, found by trying every block."""
    cut, found = [WORD.findall(_lower(text)) for text in texts], set()
    for number, (template, _) in enumerate(templates):
        words = WORD.findall(_lower(template))
        wanted, span = sorted(set(words), key=lambda w: (sum(t.count(w) for t in cut), w)), math.ceil(1.25 * len(words))
        need = math.ceil(containment * len(wanted))
        for text, words in enumerate(cut):
            shared = {i: len(set(wanted) & set(words[i:i + span])) for i, w in enumerate(words) if w in wanted}
            for at, word in enumerate(words):
                best = max(((n, i) for i, n in shared.items() if i <= at < i + span), default=(0, 0))
                if best[0] >= need and word in wanted[:len(wanted) - need + 1]:
                    found.add((text, number, *best))
    return found


@pytest.mark.parametrize("containment", [0.8, 0.9, 1.0])
def test_similar_blocks_equal_brute_force(spark, containment):
    templates = (("a b c d e f g h i j", "one"), ("k l m k l", "two"), ("a b k", "three"), ("Z", "four"))
    pick = np.random.default_rng(5)
    texts = [" ".join(pick.choice(list("abcdefghijklmz") + ["x", "\n", "A,", "é"], n)) for n in (0, 3, 12, 40, 40, 300)]
    texts += [None, "j i h g f e d c\nb a", "a b c d e " + "x " * 20 + "f g h i j", "a b c d e f g h i j " * 3]
    placed = license_scan.place_words(_docs(spark, texts), {w for t, _ in templates for w in _lower(t).split()})
    blocks = license_scan.similar_blocks(placed, templates, containment)
    assert {(r.doc_id, r.template, r.shared, r.start) for r in blocks.collect()} == _blocks(texts, templates, containment)


def test_notices_are_found_whatever_the_line_breaks(spark):
    by_label = {label: text for text, label in license_scan.TEMPLATES}
    permission = license_scan.TEMPLATES[-2][0]
    scattered = ["x"] * 600
    for at, word in zip(range(0, 600, 97), ["4", "by", "under", "0", "cc", "licensed"]):
        scattered[at] = word
    texts = {
        "Intro\n\n" + textwrap.fill(permission + ' (the "Software"), to deal in the Software', 78) + "\nmore": "mit",
        textwrap.fill(by_label["bsd"] + ":", 72, initial_indent="# ", subsequent_indent="# "): "bsd",
        "By the author.\r\nLicensed under CC\r\nBY-SA 4.0": "cc-by,cc-by-sa-4.0", textwrap.fill(permission, 20): "mit",
        "Redistribution and use\n" + "of other words\n" * 20 + by_label["bsd"][23:]: "", by_label["bsd"]: "bsd",
        permission + ". " + by_label["bsd"]: "bsd,mit", permission + "\n" + by_label["bsd"]: "bsd,mit",
        " ".join(scattered): "", "\n".join(scattered): "", "wor\u212a is licensed": ""}
    got = {r.doc_id: r for r in license_scan.scan_licenses(_docs(spark, [*texts, None])).collect()}
    assert [got[i].labels for i in range(len(texts) + 1)] == [*texts.values(), ""]
    assert all(got[i].score == (1 if label else 0) for i, label in enumerate(texts.values()))


# --- benchmark passages ------------------------------------------------------------------------------

@pytest.mark.parametrize("block_words", [1_000_000, 15])
def test_benchmark_words_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    items = {"b": _sentence(1, 14), "a": _sentence(1, 12) + " other", "short": "tiny item", "none": "", "null": None}
    docs = [items["b"].upper(), "x " + _sentence(1, 9), _sentence(1, 10), "a tiny, item tiny item", None, "",
            _sentence(2, 300) + " " + items["a"] + " " + items["b"], "tiny", _sentence(1, 5) + " gap " + _sentence(1, 14)[15:]]
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = {r.doc_id: r.found for r in decontaminate.find_benchmark_text(_docs(spark, docs), benchmark).collect()}
    for i, text in enumerate(docs):
        words, hit, found = WORD.findall(_lower(text)), set(), set()
        for item, passage in items.items():
            p = WORD.findall(_lower(passage))
            for k in range(max(len(p) - 10, 0) + 1 if p else 0):
                phrase = p[k:k + 10]
                for s in range(len(words)):
                    if words[s:s + len(phrase)] == phrase:
                        hit.update(range(s, s + len(phrase)))
                        found.add(item)
        assert (got[i].n_words, got[i].hit, got[i].items) == (len(words), sorted(hit), sorted(found))


def test_near_matches_and_clean_documents(spark):
    passage = _sentence(3, 10).split()
    docs = _docs(spark, [" ".join(passage[:5] + ["new"] + passage[5:]), " ".join(passage), _sentence(4, 50), None])
    benchmark = spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string")
    got = [(r.found.items, r.found.near) for r in
           decontaminate.find_benchmark_text(docs, benchmark).orderBy("doc_id").collect()]
    assert got == [([], ["7"]), (["7"], []), ([], []), ([], [])]
    left = decontaminate.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 2, 3]
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == 4


# --- repeated passages -------------------------------------------------------------------------------

def test_repeated_passages_equal_brute_force(spark):
    shared, other = _sentence(5, 60), _sentence(6, 23)
    docs = [_sentence(7, 40) + " " + shared, shared + "\n\t" + _sentence(8, 30), " ".join(shared.split()[7:40]), other + " x " + other,
            "same " * 70, None, "", " ".join(shared.split()[:19]), shared, _sentence(9, 25), "y " + other[:-1], "\u00a0" + other]
    got = {r.doc_id: tuple(r) for r in repeated_text.remove_repeated_text(_docs(spark, docs)).collect()}
    seen = set()
    for i, text in enumerate(docs):
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert got[i] == (i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_repeated_text_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, _sentence(1, 30)), (1, _sentence(1, 30))], "doc_id long, text string")
    assert {r.n_removed for r in repeated_text.remove_repeated_text(docs).collect()} == {0}
    assert repeated_text.remove_repeated_text(docs.limit(0)).count() == 0


# --- near duplicates ---------------------------------------------------------------------------------

def _components(prints, distance):
    parent = {i: i for i in prints}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: top(i) for i in prints}


def test_near_duplicate_groups_equal_brute_force(spark):
    base = _sentence(10, 300).split()
    docs = [" ".join(base), *(" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 300, 12)),
            *(_sentence(s, 40) for s in range(20, 60)), "Two words", "two WORDS", None, "", "  "]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(_docs(spark, docs)).collect()}
    prints = {}
    for i, text in enumerate(docs):
        words = _lower(text).split()
        shingles = [" ".join(words[k:k + 4]) for k in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    groups = _components(prints, 4)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    left = simhash.drop_near_duplicates(_docs(spark, docs))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicate_groups(_docs(spark, docs).limit(0)).count() == 0


def test_every_close_pair_is_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 12).tolist()
    prints = {c for c in centres}
    for c in centres:
        for _ in range(25):
            prints.add(c ^ sum({1 << int(b) for b in rng.integers(0, 64, 4)}))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    parent = {p[0]: p[0] for p in signed}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        assert ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4
        parent[top(a)] = top(b)
    for a in parent:
        for b in parent:
            if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4:
                assert top(a) == top(b)


# --- toxicity ----------------------------------------------------------------------------------------

def test_ordinal_fit_orders_grades():
    rows = [[0]] * 60 + [[1]] * 60 + [[0, 1]] * 60 + [[]] * 60
    grades = np.array([0] * 55 + [1] * 5 + [1] * 55 + [2] * 5 + [2] * 55 + [1] * 5 + [0] * 60)
    weights, thresholds = toxicity.fit_ordinal(rows, grades, 2, 3, steps=1500)
    assert thresholds[0] < thresholds[1] and weights[1] > 0
    model = toxicity.OrdinalModel({}, thresholds)
    severity = model.above(np.array([0, weights[1], weights[0] + weights[1]])).sum(axis=1)
    assert severity[0] < 0.3 < severity[1] < severity[2]


def test_toxic_texts_are_graded_by_how_much_marks_them():
    toxic = np.array([False, True, True, True, True, True, True])
    assert toxicity.grade_by_extent(toxic, np.array([9, 1, 1, 2, 2, 5, 7])).tolist() == [0, 1, 1, 2, 2, 3, 3]
    assert toxicity.grade_by_extent(toxic, np.array([0] * 7)).tolist() == [0] + [1] * 6
    assert toxicity.grade_by_extent(toxic & False, np.arange(7)).tolist() == [0] * 7


def test_more_insults_are_more_severe_in_held_out_rows(spark):
    # Ten insults made up for the test; a text holds one, four or eight of them.
    insults = [f"{c}umblix" for c in "bcdfghjklm"]
    n = [(0, 0, 0, 1, 4, 8)[i % 6] for i in range(900)]
    docs = [(i, _sentence(i, 30) + " " + " ".join(np.roll(insults, i // 6)[:k]), int(k > 0)) for i, k in enumerate(n)]
    table = spark.createDataFrame(docs, "doc_id long, text string, grade int")
    model = toxicity.fit(table, table.where("doc_id % 12 < 6"))
    scored = toxicity.score_toxicity(table.where("doc_id % 12 >= 6"), model).collect()
    severity = {k: [r.toxicity.severity for r in scored if n[r.doc_id] == k] for k in (0, 1, 4, 8)}
    assert max(severity[0]) < min(severity[1]) and max(severity[1]) < min(severity[4]) and max(severity[4]) < min(severity[8])


def test_toxic_documents_are_found_in_held_out_rows(spark):
    # The insult is an invented word in several forms.
    docs = [(i, _sentence(i, 40) + (f" grumblix{i % 7}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string, grade int")
    model = toxicity.fit(table, table.where("doc_id % 2 = 0"))
    odd = table.unionByName(spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "GRUMBLIX", 1)], table.schema))
    scored = toxicity.score_toxicity(odd.where("doc_id % 2 = 1 or doc_id >= 900"), model).collect()
    assert all(r.toxicity.toxic == (r.grade > 0) for r in scored)
    fresh = table.where("doc_id % 4 = 0 or doc_id % 4 = 1")
    assert toxicity.drop_toxic(fresh, model).where("grade > 0").count() == 0
    assert toxicity.drop_toxic(fresh, model).count() == 100
    assert toxicity.drop_toxic(fresh, toxicity.fit(table, table.limit(0))).count() == fresh.count()


# --- archives ----------------------------------------------------------------------------------------

def test_archives_give_back_every_page(spark, scratch):
    body = "<p>Zażółć\r\n\r\ngęślą</p>" * 9
    rows = [(5, "http://a/\r\nX: y", body), (2, "http://b", body), (9, None, None), (3, "http://c", ""), (4, "d", "short"),
            (1, "e", "short"), (None, "f", body), (2, "g", body), (2 ** 60 + 1, "h", body)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, scratch, date=datetime(2026, 1, 2))
    got = sorted((r.id or -1, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
                  bytes(r.payload).decode() if r.payload is not None else None) for r in warc.read_records(index).collect())
    expected = sorted(((i or -1), *((("revisit", 2) if i and i != 2 and h == body else ("response", None))),
                       len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                       None if i and i != 2 and h == body else h or "") for i, _, h in rows)
    assert got == expected
    chosen = warc.read_records(index.where("id = 4")).collect()
    assert [(r.id, bytes(r.payload)) for r in chosen] == [(4, b"short")]
    assert warc.write_archives(pages.limit(0), scratch).count() == 0


def test_close_ranges_are_read_together():
    assert list(warc.ranges([0, 10, 20, 10 ** 7, 10 ** 7 + 5], [10, 10, 5, 5, 5])) == [(0, 3), (3, 5)]
    assert list(warc.ranges([], [])) == []


# --- page text ---------------------------------------------------------------------------------------

LONG = "A sentence of the article, with commas, and enough words to count as text."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<script>var a = '<p>x</p>'</script>", ""), ("plain &amp; simple", "plain & simple"),
    (f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Short.<br>Line</article><footer>f</footer>",
     f"Title\n\n{LONG}\n\nShort. Line"),
    (f"<div class='sidebar'><p>{LONG}</p></div><div id=content><p>{LONG}</p><ul><li>one<li>two</ul></div>"
     f"<div class='comments'><p>{LONG} {LONG}</p></div>", f"{LONG}\n\none\n\ntwo"),
    (f"<main><section><p>{LONG}</p></section><form><p>{LONG}</p></form><section><p>Last\n  one</p></section></main>",
     f"{LONG}\n\nLast one"),
    (f"<div><div class=links>{'<a href=x>One, two, three, four, five</a> ' * 9}</div><div><p>{LONG}</p></div></div>", LONG),
    ("<div>" * 3000 + LONG, LONG), (f"<p><b>{LONG}<p>{LONG}</p></b>", f"{LONG}\n\n{LONG}"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


TEN = f"<p>{LONG}</p>" * 10
TEN_TEXT = "\n\n".join([LONG] * 10)
LINKS = "<ul>" + "<li><a href=x>Another page, and more</a>" * 5 + "</ul>"


@pytest.mark.parametrize("html, text", [
    (f"<body><h1>Title</h1><p>{LONG} {LONG}</p><div>{TEN}</div></body>", f"Title\n\n{LONG} {LONG}\n\n{TEN_TEXT}"),
    (f"<main><h1>Title</h1><p>Short lead.</p><article>{TEN}</article><h2>More</h2>{LINKS}</main><p>{LONG}</p>",
     f"Title\n\nShort lead.\n\n{TEN_TEXT}"),
    (f"<div>{LINKS}<section><h2>One</h2><div>{TEN}</div></section><section><h2>Two</h2><div><p>A short one.</div></section>"
     f"</div><h2>Elsewhere</h2>{LINKS}", f"One\n\n{TEN_TEXT}\n\nTwo\n\nA short one."),
    (f"<h1>Title</h1>{LINKS}<p>Someone<div>Loose text, first.<div>{TEN}</div></div><p><a href=x>{LONG}</a></p>",
     f"Title\n\nLoose text, first.\n\n{TEN_TEXT}"),
])
def test_leads_and_short_sections_beside_the_article_belong_to_it(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (f"<!DOCTYPE html><html><head><title>T</title><meta charset=utf-8><body><h1>Title</h1>{TEN}", f"Title\n\n{TEN_TEXT}"),
    (f"<head><title>T</title><style>p{{}}</style><div>{TEN}</div>", TEN_TEXT), (f"<title>T</title>{TEN}", TEN_TEXT),
    (f"<head><title>T</title>\n{LONG}", LONG),
    (f"<div class='content-with-sidebar'>{TEN}<div class=sidebar>{LONG}</div></div>", TEN_TEXT),
    (f"<div id=sidebar-layout><p>{LONG}</p>{TEN}</div><div class=sidebar>{TEN}</div>", f"{LONG}\n\n{TEN_TEXT}"),
    (f"<article class='post comments-open'>{TEN}</article><div class=comments>{TEN}{TEN}</div>", TEN_TEXT),
    (f"<div class=comments-5><h1>Title</h1>{TEN}</div><p>{LONG}</p>", f"Title\n\n{TEN_TEXT}\n\n{LONG}"),
    (f"<body><form action=/><nav>{LINKS}</nav><h1>Title</h1>{TEN}<input><div class=replies>{TEN}{TEN}</div></form>",
     f"Title\n\n{TEN_TEXT}"),
    (f"<div><p>{LONG}</p></div><div class=comments>{TEN}</div><div id=cookies>{TEN}</div>", LONG),
    (f"<p>{LONG} <span class=share>Tell all</span> {LONG}</p><p class=share>Tell all, now.</p>", f"{LONG} {LONG}"),
])
def test_layouts_named_after_other_parts_keep_the_article(html, text):
    assert html_text.main_text(html) == text


def test_main_text_as_a_column(spark):
    pages = spark.createDataFrame([(1, f"<article>{LONG}</article>"), (2, None)], "page_id long, html string")
    got = pages.select("page_id", html_text.extract_main_text(F.col("html")).alias("text")).collect()
    assert {tuple(r) for r in got} == {(1, LONG), (2, "")}


# --- packing -----------------------------------------------------------------------------------------

def test_sequences_hold_every_word_once(spark):
    texts = [_sentence(i, 1 + i * 37 % 150) for i in range(200)] + [_sentence(0, 1000), None, "", "   "]
    docs = _docs(spark, texts)
    rows = packing.pack_sequences(docs, word_count(F.col("text")), capacities=(50, 100, 200), group_pieces=70).collect()
    by_doc, by_bin = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.length))
        by_bin[r.bin_id].append(r)
    for i, text in enumerate(texts):
        at = 0
        for start, length in sorted(by_doc[i]):
            assert start == at
            at += length
        assert at == len((text or "").split())
    for parts in by_bin.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.position):
            assert r.position == at
            at += r.length
        assert {r.bin_length for r in parts} == {at}
        assert {r.capacity for r in parts} == {min(c for c in (50, 100, 200) if c >= at)}
    assert packing.pack_sequences(docs.limit(0), word_count(F.col("text"))).count() == 0


def test_best_fit_takes_the_tightest_bin():
    bins, positions, used, capacities = packing.pack([60, 50, 40, 30], (100, 50), overhead=0)
    assert bins[0] == bins[2] and positions[2] == 60 and used[bins[0]] == 100
    assert capacities[bins[3]] in (50, 100) and sum(used) == 180
    assert packing.pack([], (10,)) == ([], [], [], [])


def _least_cost(lengths, capacities):
    """The least cost of any packing, found by trying every way to divide ``lengths`` into bins."""
    costs = {c: packing.sequence_cost(c) for c in capacities}

    def place(left, bins):
        if not left:
            return sum(costs[min(c for c in capacities if c >= b)] for b in bins)
        tries = [place(left[1:], bins + [left[0]])]
        tries += [place(left[1:], bins[:k] + [b + left[0]] + bins[k + 1:]) for k, b in enumerate(bins)
                  if b + left[0] <= max(capacities)]
        return min(tries)

    return place(lengths, [])


def test_packings_cost_little_more_than_the_best():
    pick, costs = np.random.default_rng(3), []
    for _ in range(60):
        lengths = [int(n) for n in pick.choice([60, 200, 500, 900, 1500, 3000, 4096], 7) - pick.integers(0, 50, 7)]
        used = packing.pack(lengths)[3]
        costs.append((sum(map(packing.sequence_cost, used)), _least_cost(lengths, packing.CAPACITIES)))
        assert costs[-1][0] <= 1.25 * costs[-1][1], lengths
    assert sum(c for c, _ in costs) <= 1.03 * sum(best for _, best in costs)


def test_several_lengths_are_used_where_that_costs_less():
    lengths = [3900] * 20 + [1900] * 20 + [250] * 200 + [100] * 40
    bins, _, used, capacities = packing.pack(lengths)
    assert set(capacities) == {512, 2048, 4096}
    only_long = packing.pack(lengths, (4096,))[3]
    assert sum(map(packing.sequence_cost, capacities)) < 0.95 * sum(map(packing.sequence_cost, only_long))
    assert sum(used) > 0.97 * sum(capacities)
