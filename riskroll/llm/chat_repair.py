"""Repair damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn,
without blank, repeated or cut-off messages.  Edits are Delete, Insert (an empty message), Keep and Rerole.

All choices are made by the minimum of integers.  An edit of the message at place p of n weighs its cost in the
high digits plus a code in the low digit of place p; sums along a path then compare by cost first, then by the
letters of the edits in alphabetical order, and an end without an insertion is a zero.  No two edits of one
message begin alike, so a digit a message is enough even though an insertion before it adds a letter.  Long
conversations are cut into pieces whose cheapest crossings, from each state to each state, are found apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskroll.session import cut_lineage, ship_package

PIECE = 1024
SPACE = " \t\n\x0b\x0c\r"

DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5  # costs; a message that stays although cut off costs extra
#: What is done at each message, by its code: letters in alphabetical order.  7 and 6, and 4 and 3, differ in the role
#: given; which one applies follows from the edits before, so they never compete.
LETTERS = {1: "D", 2: "IK", 3: "IR", 4: "IR", 5: "K", 6: "R", 7: "R"}
# States: what the last message is.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the role that an insertion or a new role must have
_ROLES = {"u": USER, "a": ASSISTANT}


def _choices(symbol: str) -> list[tuple[int, int, int, int]]:
    """All edits of a message: (state before, state after, cost, code).

    Deleting after an insertion is left out: inserting later costs the same and comes first.  Nor are two
    insertions in a row ever cheapest, as both could be left out, or the system turn before them deleted.
    """
    out = [(state, state, DELETE, 1) for state in range(4)]
    if symbol == "-":
        return out
    extra, initial = (CUT_OFF if symbol.isupper() else 0), symbol.lower()
    for state, role in _NEXT.items():
        after = _NEXT[role]
        out += [(state, role, REROLE + extra, 6 if role == USER else 7), (state, after, INSERT + REROLE + extra, 3 if after == USER else 4)]
        if _ROLES.get(initial) == role:
            out.append((state, role, extra, 5))
        if _ROLES.get(initial) == after:
            out.append((state, after, INSERT + extra, 2))
    return out + ([(NOTHING, SYSTEM, extra, 5)] if initial == "s" else [])


#: `-`: to be deleted; s, u, a: initial of the role, x: another role; in capitals: cut off.
_CHOICES = {s: _choices(s) for s in "-suaxSUAX"}


def crossings(symbols: str, first: bool) -> list[tuple[int, int, int, str]]:
    """The cheapest way through a piece from each state to each state: (from, to, cost, octal codes)."""
    n, out = len(symbols), []
    for start in (NOTHING,) if first else range(4):
        best = {start: 0}
        for i, symbol in enumerate(symbols):
            now: dict[int, int] = {}
            for before, after, cost, code in _CHOICES[symbol]:
                if before in best:
                    weight = best[before] + (cost << 3 * n) + (code << 3 * (n - 1 - i))
                    now[after] = min(weight, now.get(after, weight))
            best = now
        out += [(start, end, w >> 3 * n, f"{w & (1 << 3 * n) - 1:0{n}o}") for end, w in best.items()]
    return out


def cheapest(pieces: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and codes of the cheapest repair of a conversation, given the crossings of its pieces in order.

    The last code stands for the end: 1 if an assistant's message is inserted there.
    """
    n = sum(len(piece[0][3]) for piece in pieces) + 1
    best, left = {NOTHING: 0}, n
    for piece in pieces:
        left -= len(piece[0][3])
        now: dict[int, int] = {}
        for before, after, cost, codes in piece:
            if before in best:
                weight = best[before] + (cost << 3 * n) + (int(codes, 8) << 3 * left)
                now[after] = min(weight, now.get(after, weight))
        best = now
    ends = {NOTHING: 0, ASSISTANT: 0, USER: (INSERT << 3 * n) + 1}
    least = min(w + ends[state] for state, w in best.items() if state in ends)
    return least >> 3 * n, f"{least & (1 << 3 * n) - 1:0{n}o}"


def judge(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Put messages in order and name their first fault: (conversation, place, turn, role, text, fault, ...).

    Faults are `blank` (nothing but white space), `duplicate` (role and text stood before in the
    conversation) and `truncated` (the last character isn't one of . ! ?).  Messages are ordered by turn, null first, those
    of one turn by role and text.  Null roles and texts are empty; messages without a conversation are left out.
    """
    rows = messages.select(F.col(id_col).alias("conversation"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                           F.coalesce(text_col, F.lit("")).alias("text")).where("conversation is not null")
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    seen = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    initial = F.substring("role", 1, 1)
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    return (rows.withColumn("repeats", F.row_number().over(seen) > 1)
            .select("*", (F.row_number().over(order) - 1).alias("place"), F.lag(initial).over(order).alias("before"), F.lag("turn").over(order).alias("last_turn"))
            .select("conversation", "place", "turn", "role", "text",
                    F.when(ending == "", "blank").when(F.col("repeats"), "duplicate").when(~ending.isin(".", "!", "?"), "truncated").alias("fault"),
                    (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))).alias("new_turn"),
                    (~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal")))


def repair(messages: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations; arguments as for `judge`.  Returns a report and the repaired messages.

    The report has a row for each conversation: `gaps` (turns missing between the first and the last), the number
    of messages by fault, `illegal` (neighbours whose roles don't follow each other), the `cost` of the edits and
    their initials as `audit`.  Repaired messages are (conversation, place, part, edit, role, text), in the order
    of place and part.  An empty table gives two empty ones; a conversation may lose all its messages.
    """
    ship_package(messages.sparkSession)
    judged = cut_lineage(judge(messages, **columns))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    piece = F.floor(F.col("place") / PIECE).cast("int")
    counts = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")} | {"illegal": F.count_if("illegal"), "turns": F.count_if("new_turn")}
    pieces = judged.groupBy("conversation", piece.alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol")))), lambda s: s["symbol"]), "").alias("symbols"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), *(c.alias(name) for name, c in counts.items()))
    ways = F.udf(crossings, "array<struct<before: int, after: int, cost: long, codes: string>>", useArrow=True)
    choose = F.udf(cheapest, "struct<cost: long, codes: string>", useArrow=True)
    plans = cut_lineage(
        pieces.withColumn("ways", ways("symbols", F.col("piece") == 0)).groupBy("conversation")
        .agg(F.array_sort(F.collect_list(F.struct("piece", "ways"))).alias("ways"), F.min("low").alias("low"), F.max("high").alias("high"),
             *(F.sum(name).alias(name) for name in counts))
        .withColumn("plan", choose(F.transform("ways", lambda w: w["ways"]))).drop("ways"))
    codes = F.col("plan.codes")
    audit = F.concat(F.substring(codes, F.lit(1), F.length(codes) - 1), F.when(F.endswith(codes, F.lit("1")), "I").otherwise(""))
    for code, letters in LETTERS.items():
        audit = F.replace(audit, F.lit(str(code)), F.lit(letters))
    report = plans.select("conversation", F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).cast("long").alias("gaps"),
                          "blank", "duplicate", "truncated", "illegal", "plan.cost", audit.alias("audit"))
    return report, _repaired(judged, plans, piece)


def _repaired(judged: DataFrame, plans: DataFrame, piece: F.Column) -> DataFrame:
    """Apply the planned edits to the messages."""
    cut = plans.select("conversation", F.length("plan.codes").alias("n"), F.explode(F.expr(
        f"transform(sequence(0, CAST((length(plan.codes) - 1) DIV {PIECE} AS INT)), "
        f"i -> struct(i AS piece, substring(plan.codes, i * {PIECE} + 1, {PIECE}) AS codes))")).alias("cut")).select("conversation", "n", "cut.*")
    code = F.substring("codes", (F.col("place") % PIECE + 1).cast("int"), F.lit(1))
    given = F.when(F.col("code").isin("3", "6"), "user").when(F.col("code").isin("4", "7"), "assistant").otherwise(F.col("role"))
    other = F.when(F.substring(given, 1, 1) == "u", "assistant").otherwise("user")

    def message(edit: F.Column, role: F.Column, text: F.Column) -> F.Column:
        return F.struct(edit.alias("edit"), role.alias("role"), text.alias("text"))

    inserted = message(F.lit("Insert"), other, F.lit(""))
    itself = message(F.when(F.col("code").isin("2", "5"), "Keep").otherwise("Rerole"), given, F.col("text"))
    done = (judged.withColumn("piece", piece).join(cut, ["conversation", "piece"]).withColumn("code", code).where("code <> '1'")
            .select("conversation", "place", F.posexplode(F.when(F.col("code").isin("2", "3", "4"), F.array(inserted, itself)).otherwise(F.array(itself))).alias("part", "m"))
            .select("conversation", "place", "part", "m.*"))
    ends = plans.where("plan.codes LIKE '%1'").select(
        "conversation", (F.length("plan.codes") - 1).alias("place"), F.lit(0).alias("part"), F.lit("Insert").alias("edit"), F.lit("assistant").alias("role"), F.lit("").alias("text"))
    return done.unionByName(ends)
