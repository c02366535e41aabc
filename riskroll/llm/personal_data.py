"""Find personal data in texts: formats with known rules, and identifiers that the words around them give away.

Identifiers without a fixed format are learnt from the corpus.  Seeds are long hexadecimal values and all
e-mails, addresses, card and phone numbers of a known format.  A value's patterns are the label before it
("password=", "token = ") and, for numbers, also the words before and after it.  For each kind, patterns
and values form a graph, in which confidence flows from the seeds to the patterns that stand by them and
from there to other values.  Values by patterns of high confidence are reported whatever their format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.session import cut_lineage

#: Java patterns, written so that they neither recurse nor start again inside a run they have read.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LABELLED = r"(?<![A-Za-z_])[A-Za-z_]++ ?[:=] ?[\"']?[^\s\"',;]{6,}+"
#: Long runs of hexadecimal digits with both figures and letters.
SEED = r"^(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{16,}+$"

#: Numbers of 6 to 19 digits, written in any way.
NUMBER = r"(?<![\p{L}0-9+._-])[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){5,18}+(?![0-9])"

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENT = 0.8
_FOUND = "array<struct<start: int, end: int, value: string>>"
_SEEN = "array<struct<pattern: string, value: string, start: int, end: int, number: boolean>>"
_SPANS = "array<struct<kind: string, start: int, end: int>>"


PIECE = 256  # matches whose places are found in one go


def matches(text: Column, pattern: str) -> Column:
    """All matches of a Java pattern with their places in code points (end exclusive).

    Places follow from the lengths of all that stands before.  Since arrays can only grow by being copied, matches are
    taken in pieces, each with the place where it starts; the time thus grows with the number of matches, not its square.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    pieces = F.transform(F.array(parts), lambda all_: F.transform(  # an array of one, so that parts are made once
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / PIECE).cast("int")), lambda i: F.transform(
            F.sequence(i * PIECE, F.least(F.size(all_), (i + 1) * PIECE) - 1), lambda j: all_[j])))[0]

    def length(m: Column) -> Column:
        return F.length(m["gap"]) + F.coalesce(F.length(m["value"]), F.lit(0))

    def starts(of: Column) -> Column:
        """Where each piece starts, and where the text ends."""
        return F.aggregate(of, F.array(F.lit(0)), lambda at, piece: F.concat(
            at, F.array(F.element_at(at, -1) + F.aggregate(piece, F.lit(0), lambda n, m: n + length(m)))))

    started = F.transform(F.array(pieces), lambda of: F.arrays_zip(of.alias("piece"), starts(of).alias("at")))[0]

    def placed(p: Column) -> Column:
        return F.aggregate(
            p["piece"], F.struct(p["at"].alias("at"), F.array().cast(_FOUND).alias("out")),
            lambda s, m: F.when(m["value"].isNull(), s).otherwise(F.struct(
                (s["at"] + length(m)).alias("at"),
                F.concat(s["out"], F.array(F.struct(
                    (s["at"] + F.length(m["gap"])).alias("start"), (s["at"] + length(m)).alias("end"), m["value"].alias("value")))).alias("out"))))["out"]

    return F.flatten(F.transform(F.filter(started, lambda p: p["piece"].isNotNull()), placed))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """The check of payment card numbers: every second digit from the right doubled, digits summed."""
    digits = F.reverse(_digits(value))
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.when(
        i % 2 == 0, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, i, F.lit(1)).cast("int") + 1)
    ).otherwise(F.substring(digits, i, F.lit(1)).cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_ip(value: Column) -> Column:
    part = "0*+(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])?"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _formats(text: Column) -> Column:
    """Spans of the kinds with known formats, in the order of KINDS, then by place."""
    none = F.array().cast(_FOUND)
    found = {
        "email": F.when(text.contains("@"), matches(text, EMAIL)).otherwise(none),
        "ip": F.filter(matches(text, IP), lambda m: _is_ip(m["value"])),
        "card": F.filter(matches(text, CARD), lambda m: passes_luhn(m["value"])),
        "phone": F.filter(F.when(text.contains("+"), matches(text, PHONE)).otherwise(none),
                          lambda m: F.length(_digits(m["value"])).between(9, 15)),
    }
    return F.concat(*(_of_kind(found[kind], kind) for kind in KINDS)).cast(_SPANS)


def _of_kind(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _labelled(text: Column) -> Column:
    """Values behind a label: the label as a pattern, the value, and its place."""
    found = F.when(text.rlike("[:=]"), matches(text, LABELLED)).otherwise(F.array().cast(_FOUND))

    def value(m: Column) -> Column:
        return F.regexp_extract(m["value"], r"[:=] ?[\"']?(.*)$", 1)

    return F.transform(found, lambda m: F.struct(
        F.lower(F.regexp_extract(m["value"], r"^[^:=]*[:=]", 0)).alias("pattern"), value(m).alias("value"),
        (m["end"] - F.length(value(m))).alias("start"), m["end"].alias("end"), F.lit(False).alias("number")))


def _numbers(text: Column) -> Column:
    """Numbers with the words around them, as `_labelled` has them: a row for each pattern."""
    gaps = F.split(text, NUMBER, -1)
    around = F.arrays_zip(matches(text, NUMBER).alias("m"), gaps.alias("before"), F.slice(gaps, 2, F.size(gaps)).alias("after"))

    def patterns(x: Column) -> Column:
        before, after = F.lower(F.right(x["before"], F.lit(40))), F.lower(F.left(x["after"], F.lit(40)))
        found = F.array(F.regexp_extract(before, r"(?<!\p{L})\p{L}++ ?[:=#][ (\"']{0,2}$", 0),
                        F.regexp_extract(before, r"(?<!\p{L})\p{L}++[^\p{L}\p{N}\n]{1,3}\p{L}++[^\p{L}\p{N}\n]{1,3}$", 0),
                        F.regexp_extract(after, r"^[^\p{L}\p{N}\n]{1,3}\p{L}++[^\p{L}\p{N}\n]{1,3}\p{L}++(?=[^\p{L}])", 0))
        return F.transform(F.filter(found, lambda p: p != ""), lambda p: F.struct(
            p.alias("pattern"), x["m"]["value"].alias("value"), x["m"]["start"].alias("start"), x["m"]["end"].alias("end"), F.lit(True).alias("number")))

    found = F.flatten(F.transform(F.filter(around, lambda x: x["m"].isNotNull()), patterns))
    return F.when(text.rlike(NUMBER), found).otherwise(F.array().cast(_SEEN))


def _kinds(pattern: Column, value: Column, number: Column) -> Column:
    """The kinds that a value can be of, and whether its format alone says so.

    A number that fails the check of card numbers can be a misspelt one only behind a label.
    """
    digits = F.length(_digits(value))

    def kind(name: str, seed: Column, possible: Column) -> Column:
        return F.when(possible, F.struct(F.lit(name).alias("kind"), F.coalesce(seed, F.lit(False)).alias("seed")))

    return F.array_compact(F.array(
        kind("id", value.rlike(SEED), ~number),
        kind("email", value.rlike(rf"^{EMAIL}[.)>\]]*$"), ~number),
        kind("ip", _is_ip(value), ~number),
        kind("phone", value.rlike(r"^\(?\+") & digits.between(9, 15), number & digits.between(6, 15)),
        kind("card", (digits >= 13) & passes_luhn(value), number & (digits >= 12) & pattern.rlike("[:=#]"))))


def confident_patterns(seen: DataFrame, rounds: int = ROUNDS, least: float = CONFIDENT) -> DataFrame:
    """Score patterns by the values they stand by, and values by their patterns, in turn and for each kind.

    `seen` has a row (kind, pattern, value, seed) for each place.  Seeds have confidence 1.  A pattern has the sum
    of its distinct values' confidences over their number plus one, so that rare ones don't count as
    sure; a value has that of at least one of its patterns being right.  Returns (kind, pattern, confidence).
    """
    edges = cut_lineage(seen.select("kind", "pattern", F.sha2("value", 256).alias("item"), "seed").distinct())
    items = edges.groupBy("kind", "item").agg(F.max("seed").cast("double").alias("belief"))
    for _ in range(rounds):
        patterns = edges.join(items, ["kind", "item"]).groupBy("kind", "pattern").agg((F.sum("belief") / (F.count("*") + 1)).alias("confidence"))
        items = cut_lineage(edges.join(patterns, ["kind", "pattern"]).groupBy("kind", "item").agg(
            F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(F.sum(F.log1p(-F.col("confidence"))))).alias("belief")))
    return patterns.where(F.col("confidence") >= least)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `id_col`, `text_hash` and `spans` for every row of `docs`.

    `spans` are (kind, start, end) in code points, end exclusive: emails, ips, cards and phones, each kind
    leftmost first and without overlaps within the kind, then kind "id", values of any kind that only learnt
    patterns give away.  A null text is empty and has no spans.  Rows that repeat an id and a text have equal spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(
        docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
        .select("id", F.xxhash64("text").alias("text_hash"), _formats(text).alias("spans"), F.concat(_labelled(text).cast(_SEEN), _numbers(text).cast(_SEEN)).alias("labelled")))
    seen = rows.where(F.size("labelled") > 0).select("id", "text_hash", F.explode("labelled").alias("m")).select("id", "text_hash", "m.*")
    seen = seen.select("*", F.explode(_kinds(F.col("pattern"), F.col("value"), F.col("number"))).alias("k")).select("*", "k.*")
    learnt = (seen.join(F.broadcast(confident_patterns(seen)), ["kind", "pattern"]).where("kind = 'id' or not seed")
              .groupBy(F.col("id").alias("i"), F.col("text_hash").alias("h"))
              .agg(F.array_sort(F.collect_set(F.struct(F.lit("id").alias("kind"), "start", "end", (F.col("kind") == "id").alias("secret"))))
                   .alias("more")))
    # Part of a number or an address that has been found by its format is no find of its own.
    new = F.filter("more", lambda m: m["secret"] | ~F.exists("spans", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    new = F.array_distinct(F.transform(new, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))))
    return (rows.join(learnt, F.col("id").eqNullSafe(F.col("i")) & (F.col("text_hash") == F.col("h")), "left")
            .select(F.col("id").alias(id_col), "text_hash",
                    F.concat("spans", F.coalesce(new.cast(_SPANS), F.array().cast(_SPANS))).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """Put the kind in brackets in place of each span; spans that overlap become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    state = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda s, m: F.struct(
            F.greatest(s["at"], m["end"]).alias("at"),
            F.when(m["start"] < s["at"], s["out"]).otherwise(F.concat(
                s["out"], F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit("["), F.upper(m["kind"]), F.lit("]"))).alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def redact_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return `docs` with all personal data in `text_col` replaced; rows, order of columns and nulls stay."""
    found = personal_data(docs, id_col, text_col).where(F.size("spans") > 0).select(
        F.col(id_col).alias("_i"), F.col("text_hash").alias("_h"), F.col("spans").alias("_spans")).dropDuplicates(["_i", "_h"])
    joined = docs.join(found, docs[id_col].eqNullSafe(found._i) & (F.xxhash64(docs[text_col].cast("string")) == found._h), "left")
    return joined.select(*(F.when(found._spans.isNull(), docs[c]).otherwise(redact(docs[c], found._spans)).alias(c)
                           if c == text_col else docs[c] for c in docs.columns))
