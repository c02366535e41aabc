"""Corpus operators against brute force on small made-up rows: nulls, empty texts, ties, repeats, clashing columns."""

import itertools
import random
import re
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskroll.llm import (chat, decontamination, html_text, licences, mixing, near_duplicates, personal_data, toxicity,
                          url_filters, vector_search)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, source string, id long, score double"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def documents(spark, texts):
    """Rows with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None if i % 7 == 6 else f"s{i % 3}", -1, 0.5) for i, t in enumerate(texts)], DOCS)


def edited(rng, base, n):
    base = list(base)
    for _ in range(n):
        base[rng.randrange(len(base))] = f"w{rng.randrange(10**6)}"
    return " ".join(base)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    bases = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (60, 60, 200, 12)]
    out = [edited(rng, b, rng.randrange(5)) for b in bases for _ in range(15)]
    return out + out[:5] + [None, "", "...", "one two", "One, two!", "Überfluß é ö", "Überfluß É ö", " ".join(bases[2]) * 20]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_TEXTS, 4])  # 4: groups are cut into blocks that meet in pairs
def test_near_duplicates(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(t)) else frozenset() for t in texts]
    links, group = [0] * len(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    got = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(r.class_id, r.n_links) for r in got] == list(zip(group, links, strict=True))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("part", [decontamination.PART_BYTES, 1])  # 1: every item is a part of its own
def test_benchmark_hits(spark, texts, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART_BYTES", part)
    items = [(1, texts[0]), (2, " ".join(texts[31].split()[20:50])), (10, "one TWO"), (11, None), (12, "..."), (2, texts[3])]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    for row in decontamination.benchmark_hits(docs, benchmark).collect():
        w, hit, found = words(texts[row.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if held := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= held
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
        covered = [words(texts[row.doc_id][s.start:s.end]) for s in row.spans]
        assert all(covered) and (len(row.spans) > 0) == (len(hit) > 0)
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


@pytest.mark.parametrize("part", [decontamination.PART_BYTES, 1])
def test_parts_of_a_benchmark_count_together(spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "PART_BYTES", part)
    a, b = ([f"{k}{i}" for i in range(15)] for k in "ab")
    rest = [f"w{i}" for i in range(470)]
    docs = documents(spark, [" ".join(a + rest + b), " ".join(a + rest), " ".join(a[:14] + b[:14])])
    benchmark = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(a[2:] + b))], "item_id int, text string")
    got = decontamination.benchmark_hits(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == [(500, 30, ["1", "2", "3"]), (485, 15, ["1", "3"]), (28, 28, ["1", "2", "3"])]
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [1]


def test_long_matches_are_found_in_stretches(monkeypatch):
    monkeypatch.setattr(decontamination, "STRETCH", 50)
    text = " ".join(f"w{i}" for i in range(500))
    _, found = decontamination._matches(decontamination._part([("a", text)], 13), np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert decontamination._summary([m for _, m in found]) == (500, ["a"], [{"start": 0, "end": len(text), "item": "a"}])


def test_benchmark_memory_keeps_step_with_its_text():
    rng = random.Random(5)
    rows = [(str(i), " ".join(f"w{rng.randrange(10**5)}" for _ in range(100))) for i in range(2000)]
    held = decontamination._part(rows, 13)
    size = len(held.text) + sum(x.nbytes for x in (held.hashes, held.starts, held.lengths, held.holders))
    assert size < 8 * sum(len(text) for _, text in rows)


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(1)  # "grumbo" and its forms stand for insults
    rows = [(" ".join([*(f"w{rng.randrange(300)}" for _ in range(40)), *(["grumbo" + rng.choice("aeiou")] if i % 4 == 0 else [])]), int(i % 4 == 0))
            for i in range(800)]
    docs = documents(spark, [r[0] for r in rows] + [None, ""])
    labels = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows[:400])] + [(None, 1), (800, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(got) == 802 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == bool(rows[i][1]) for i in range(400, 800)]) > 0.98
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    empty = toxicity.fit(docs, labels.limit(0))
    assert {r.score for r in toxicity.score(docs, empty).collect()} == {0.5}


def test_personal_data_and_learnt_labels(spark):
    """All addresses, numbers and secrets here are made up for the test."""
    texts = [f'a token = "{i:02d}ab56cd78ef90ab12cd{i:02d}" b' for i in range(30)]
    texts += ['x token = "hunter-2-hunter" y', "color = greenish", "é😀 x@y.zz a@b.c_d@e.f", "1.2.3.4.5 999.1.1.1",
              "4111 1111-1111 1111, 4111111111111112", "+1 (705) 555-1902 or +44", None, "", "1" * 50_000 + "a" * 50_000]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert got[30] == [("id", 11, 26)] and got[31] == []
    assert got[32] == [("email", 3, 9), ("email", 10, 15), ("email", 15, 21)]
    assert got[33] == [("ip", 0, 7)] and got[34] == [("card", 0, 19)] and got[35] == [("phone", 0, 17)]
    assert got[36] == got[37] == got[38] == []
    clean = {r.doc_id: r.text for r in personal_data.redact_documents(documents(spark, texts)).collect()}
    assert clean[30] == 'x token = "[ID]" y' and clean[32] == "é😀 [EMAIL] [EMAIL][EMAIL]" and clean[36] is None and clean[31] == texts[31]


def test_known_formats_teach_patterns_for_others(spark):
    """All numbers and addresses here are made up for the test."""
    texts = [f"Ask us, tel: +44 171 5550{i:03d} or mail: name{i}@example.org now" for i in range(30)]
    texts += [f"In row {i} of page {i} we sold {1234567 + i} of them" for i in range(30)]
    texts += ["Ask us, tel: 0171-5551234 today", "Write to mail: name.at.example today", "we sold 7654321 of them"]
    docs = documents(spark, texts)
    got = [r.text for r in personal_data.redact_documents(docs).orderBy("doc_id").collect()]
    assert got[0] == "Ask us, tel: [PHONE] or mail: [EMAIL] now"
    assert got[30:] == [*texts[30:60], "Ask us, tel: [ID] today", "Write to mail: [ID] today", texts[62]]


def test_source_mix_meets_targets(spark):
    rng = random.Random(2)
    texts = ["w " * rng.choice((1, 5, 50, 400)) for _ in range(900)] + [None, ""]
    docs = documents(spark, texts)
    rows = mixing.mix_sources(docs).toPandas()
    assert len(rows) == 902 and rows.copies.between(0, 3).all()
    taken = (rows["size"] * rows.copies).groupby(rows.source, dropna=False).sum()
    target = rows.groupby("source", dropna=False).target.max()
    assert (abs(taken - target) <= 0.01 * target + 1).all() and abs(target.sum() - rows["size"].sum()) < 1e-6
    again = mixing.mix_sources(docs.repartition(5)).toPandas().sort_values("doc_id")
    assert again.copies.tolist() == rows.sort_values("doc_id").copies.tolist()


def test_full_sources_pass_on_what_they_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 100, 1), ("b", 10, 2), ("c", 90, 3), ("d", 0, 1)], "source string, source_size long, w int")
    target = {r.source: r.target for r in mixing.source_targets(sizes, F.col("w")).collect()}
    assert target == pytest.approx({"a": 42.5, "b": 30.0, "c": 127.5, "d": 0.0})


def test_main_text_of_pages():
    body = "The story of the town is told in this book, and it was read by all who live in it. " * 2
    page = (f'<html><head><title>t</title></head><body><nav><a href=x>Home of the news</a></nav><div class="ad">Buy it now and for all</div>'
            f'<article><h1>A &amp; B</h1><p>{body}<br>more&nbsp;  text<p>Short line.<script>var a="</p>";</script>'
            f'<aside>Read this too</aside><div class="comments"><p>{body}</div></article><footer>&copy; x</footer>')
    assert html_text.main_text(page).split("\n") == ["A & B", " ".join((body + "more text").split()), "Short line."]
    plain = f"<body><ul><li><a href=x>Link of the day</a></ul><h2>Head</h2><p>{body}</p><p>End.</p></body>"
    assert html_text.main_text(plain).split("\n") == ["Head", " ".join(body.split()), "End."]
    assert [html_text.main_text(x) for x in (None, "", "<p", "<article>")] == [""] * 4


@pytest.mark.parametrize("page", [
    '<body><div class="site-content has-sidebar"><article>{}</article></div>', '<body><div class="no-sidebar with-comments">{}</div>',
    '<body><div id="widget"><article>{}</article></div><div>All rights of this site are with the owners of it, as told in the terms.</div>',
    '<body><form id="page"><main>{}</main></form>', '<body><main><div class="widget"><article>{}</article></div></main>',
    "<html><head><title>t</title><body>{}", "<head><meta charset=utf-8><title>t</title>{}",
    '<body>{}<div class="related"><article><p>The other story of the town, which is told in the next book, is here.</article></div>',
    '<body><main>{}<div class="comment-list"><article><p>I read it to the end and it was as good as the one that was before it.</article></div></main>'])
def test_wrappers_and_open_heads_do_not_hide_the_article(page):
    body = "The story of the town is told in this book, and it was read by all who live in it. " * 2
    assert html_text.main_text(page.format(f"<p>{body}</p>")) == body.strip()


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    matrix = np.round(rng.normal(size=(300, 8)), 1)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(300, None), (301, [float("nan")] * 8), (302, []), (303, [None] * 8)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7)
    whole, want = np.floor(64 * matrix), []
    for q in range(0, 300, 20):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(order)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_licences(spark):
    apache = ('/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file except in compliance\n'
              " * with the License.\n * You may obtain a copy of the License at\n *\n *  http://x\n */")
    texts = [apache, "words without an end\nReleased under the MIT License.", "We talk about the MIT License.", None, "", "You may obtain a copy of the License at"]
    got = licences.scan_licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [["Apache-2.0"], ["MIT"], [], [], [], []]
    assert got[0].sentence_ids == ["apache-2.0", "apache-use", "apache-copy"] and got[5].unmatched == ["apache-copy"]


def test_own_licence_sentences(spark):
    docs = documents(spark, ["Dedicated to the public domain.", "Not so."])
    got = licences.scan_licences(docs, sentences={"dedicated to the public domain": "pd"}, rules=(("PD", ("pd",)),)).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [["PD"], []]


def test_captures_are_judged_as_of_their_day(spark):
    entries = spark.createDataFrame(
        [("x.org", "block", date(2024, 1, 10)), ("x.org", "allow", date(2024, 6, 1)), ("ok.x.org", "allow", date(2024, 2, 1)), (None, "block", date(2024, 1, 1))],
        "domain string, action string, since date")
    captures = [("http://x.org/a", datetime(2024, 1, 9)), ("http://x.org/a", datetime(2024, 1, 10)), ("https://U@A.x.org:8/", datetime(2024, 5, 31)),
                ("http://x.org/a", datetime(2024, 6, 1)), ("http://ok.x.org", datetime(2024, 1, 31)), ("http://ok.x.org", datetime(2024, 2, 1)),
                (None, datetime(2024, 2, 1)), ("http://x.org", None), ("http://x.org/a", datetime(2024, 1, 10))]
    rows = spark.createDataFrame([(i, *c, "old") for i, c in enumerate(captures)], "n int, url string, fetched_at timestamp, entry string")
    got = url_filters.judge_captures(rows, entries).orderBy("n").collect()
    assert [r.blocked for r in got] == [False, True, True, False, True, False, False, False, True]


def test_chat_logs_round_trip(spark):
    """The turns are made up; some hold the format's own marks."""
    final = [(1, 0, "user", "a <|im_end|> <\\| <\\\\|x<"), (1, 1, "assistant", "|b\n<|im_start|>user\n"), (1, 2, None, None), (2, 0, "tool call", "")]
    log = [(1, 0, 0, 1, "delta", "user", "a <|im_"), (1, 0, 0, 2, "delta", None, "end|> <\\| <\\\\|x<"), (1, 0, 0, 2, "delta", None, "end|> <\\| <\\\\|x<"),
           (1, 1, 0, 3, "delta", "assistant", "no"), (1, 1, 0, 5, "delta", None, "<|im_start|>user\n"), (1, 1, 0, 4, "regenerate", None, "|b\n"),
           (1, 2, 0, 6, "delta", None, None), (2, 0, 0, 1, "delta", "tool call", "x"), (2, 0, 0, 2, "edit", None, "")]
    events = spark.createDataFrame(log, "conversation int, turn int, message int, seq int, kind string, role string, text string")
    done = chat.format_conversations(chat.fold_events(events)).select(
        "conversation", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_masked(F.col("formatted"), F.col("mask")).alias("learnt"))
    got = {r.conversation: r for r in done.collect()}
    for c in (1, 2):
        assert [(t.role, t.text) for t in got[c].turns] == [(r or "", t or "") for k, _, r, t in final if k == c]
    assert got[1].learnt == [final[1][3]] and got[2].learnt == []


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    none = spark.createDataFrame([], "item_id int, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    captures = spark.createDataFrame([], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "domain string, action string, since date")
    for result in (near_duplicates.near_duplicates(docs), decontamination.benchmark_hits(docs, none), toxicity.score(docs, model),
                   personal_data.personal_data(docs), mixing.take_mix(docs), licences.scan_licences(docs),
                   html_text.extract_main_text(docs.withColumn("html", F.col("text"))), vector_search.top_k(vectors, F.lit(True)),
                   url_filters.judge_captures(captures, entries)):
        assert result.count() == 0
