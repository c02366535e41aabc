"""The secret scan against plain searches and entropies counted anew for every window.  All secrets are made up."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import log2

from riskroll.llm import jobs, secret_scan
from riskroll.llm.secret_scan import CLASSES, SWITCHES, WINDOW

KNOWN = {
    "assign": (r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def known_spans(text):
    return sorted((m.start(), list(KNOWN).index(kind), m.end()) for kind, (pattern, group, least) in KNOWN.items()
                  for m in re.finditer(pattern, text) if len(m[group]) >= least)


def test_known_formats(spark):
    rng = random.Random(1)
    parts = ["token", "Secret", "PASSWORD", "apikey", "api_key", "toKen", "ſecret", ": ", "=", " = '", '"', "AKIA", "AKIAABCDEFGHIJKLMN", "0123abcd" * 2, "beef", " ",
             "hunter2hunter2", "x-y_z.w=/+", "é", "😀", "\n", "short"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)] + [None, "", "", "deadbeef" * 100_000 + " token=" + "ab-" * 100_000]
    docs = spark.createDataFrame([(i // 2, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, spans int")
    found = {}
    for r in secret_scan.find_secrets(docs).collect():
        found.setdefault(r.doc_id, []).append([(s.start, list(KNOWN).index(s.kind), s.end) for s in r.spans if s.kind in KNOWN])
    for i in range(0, len(texts), 2):
        assert sorted(found[i // 2]) == sorted(known_spans(t or "") for t in texts[i:i + 2])


def test_windows_equal_entropies_counted_anew():
    rng = random.Random(2)
    for bits in CLASSES.values():
        for _ in range(200):
            run = "".join(rng.choices("abcdefghijABCD0123456789"[:rng.randrange(4, 25)], k=rng.randrange(WINDOW, 90)))
            covered = set()
            for i in range(len(run) - WINDOW + 1):
                window = run[i:i + WINDOW]
                entropy = -sum(n / WINDOW * log2(n / WINDOW) for n in Counter(window).values())
                if sum(a.isdigit() != b.isdigit() for a, b in zip(window, window[1:])) >= SWITCHES and entropy >= bits:
                    covered |= set(range(i, i + WINDOW))
            assert {k for a, b in secret_scan.random_parts(run, bits) for k in range(a, b)} == covered


def test_random_strings_and_allow_list(spark):
    texts = {
        "key q7Rt2Zp9Lx4Vb8Nm3Ks6Wd1Yc5 here": [("random", 4, 30)],
        "key q7Rt2Zp9ExampleVb8Nm3Ks6Wd1Yc5 here": [],  # a marked example
        "abcdefghijklmnopqrstuvwxyz0123456789": [],
        "getUserAccountSettingsById2 internationalization2024edition": [],
        "secret: q7Rt2Zp9Lx4Vb8Nm3Ks6Wd1Yc5": [("assign", 0, 34)],  # not reported twice
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    marked = secret_scan.find_secrets(docs.where("doc_id = 1"), allowed=()).first()
    assert [s.kind for s in marked.spans] == ["random"]


def test_empty_table(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digests_of_all_documents(spark, root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = jobs.secret_spans(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = known_spans(texts[r.doc_id] or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        listed = ",".join(f"{list(KNOWN)[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == sha256(listed.encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == [s for s in listed.split(",") if s]
