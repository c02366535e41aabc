"""Conversation repair against a search that keeps the letters of the edits as text.  All messages are made up."""

import heapq
import random

import pytest

from riskroll.llm import chat_repair

SPACE = " \t\n\x0b\x0c\r"


def faults_of(messages):
    out, seen = [], set()
    for message in messages:
        end = message[1].rstrip(SPACE)[-1:]
        out.append("blank" if not end else "duplicate" if message in seen else "truncated" if end not in ".!?" else None)
        seen.add(message)
    return out


def search(messages):
    """Cost, letters and messages of the cheapest repair, ties by the letters; insertions are allowed anywhere."""
    faults, heap, done = faults_of(messages), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(messages) and last in ("", "a"):
            return cost, audit, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, audit + "I", i, role[0], (*out, (role, ""))))
        if i < len(messages):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                given, text = messages[i]
                extra = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, role[0], (*out, (role, text))))
                if given[:1] == role[0] or given[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, given[0], (*out, messages[i])))


@pytest.mark.parametrize("piece", [chat_repair.PIECE, 2])  # 2: even short conversations are cut into pieces
def test_cheapest_repairs(spark, monkeypatch, piece):
    monkeypatch.setattr(chat_repair, "PIECE", piece)
    rng = random.Random(3)
    talks = {c: [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                  rng.choice(["Yes.", "No!", "Why?", "and then", "", " \n", None, f"Text {t}. "])) for t in range(rng.randrange(1, 12))] for c in range(300)}
    talks[300] = [(t, "user" if t % 2 else "assistant", f"Message {t}.") for t in range(3000)]
    talks[301] = [(None, "user", "Hello."), (None, "user", "Hello."), (4, "assistant", "Hi."), (9, "user", "Bye"), (9, "user", "Bye")]
    rows = [(c, t, role, text, "x", 0) for c, talk in talks.items() for t, role, text in talk] + [(None, 1, "user", "lost", "x", 0)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string, place int")
    report, repaired = chat_repair.repair(df)
    messages = {}
    for r in repaired.orderBy("conversation", "place", "part").collect():
        messages.setdefault(r.conversation, []).append((r.role, r.text))
    report = {r.conversation: r for r in report.collect()}
    assert report.keys() == talks.keys()
    for c, talk in talks.items():
        given = [(role or "", text or "") for _, role, text in sorted(talk, key=lambda m: (m[0] is not None, m[0] or 0, m[1] or "", m[2] or ""))]
        r, faults, turns = report[c], faults_of(given), {t for t, _, _ in talk if t is not None}
        assert (r.cost, r.audit, messages.get(c, [])) == search(given)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(given, given[1:]))
        assert r.gaps == max(turns) - min(turns) + 1 - len(turns)


def test_empty_table(spark):
    report, repaired = chat_repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == repaired.collect() == []
