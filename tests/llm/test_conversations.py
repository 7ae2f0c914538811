import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from tablekit.llm import conversations
from tablekit.llm.conversations import cheapest, repaired, repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_search(marks):
    """Cheapest (cost, edits) over all repairs with up to two insertions in a row."""
    found = []

    def go(i, roles, cost, audit):
        if i == len(marks):
            for more in ("", "I", "II"):
                whole = roles + "".join("ua"[(len(roles.lstrip("s")) + k) % 2] for k in range(len(more)))
                if re.fullmatch("(s?(ua)+)?", whole):
                    found.append((cost + 3 * len(more), audit + more))
            return
        for inserts in ("", "I", "II"):
            before = roles + "".join("ua"[(len(roles.lstrip("s")) + k) % 2] for k in range(len(inserts)))
            mark, flaw = marks[i].lower(), 3 * marks[i].isupper()
            price, edits = cost + 3 * len(inserts), audit + inserts
            go(i + 1, before, price + 4, edits + "D")
            if mark != "x":
                for role, more, edit in ((mark, 0, "K"), ("u", 3, "R"), ("a", 3, "R")):
                    if re.fullmatch("s?(ua)*u?", before + role):
                        go(i + 1, before + role, price + more + flaw, edits + edit)

    go(0, "", 0, "")
    return min(found)


def test_search_finds_the_cheapest_and_first_repair():
    for n in range(4):
        for marks in itertools.product("suaoUAx", repeat=n):
            marks = "".join(marks)
            assert min(filter(None, (cheapest(marks, "", end) for end in ("", "a")))) == plain_search(marks), marks


# Messages made up for the tests.
TEXTS = ["Hello there.", "Why?", "it stops here", "", " \n", "Fine! ", None]
ROLES = ["user", "assistant", "system", "tool", None]


def made_up(seed, conversation, n):
    pick = random.Random(seed)
    usual = [(["user", "assistant"][i % 2], f"Line {i}.") for i in range(n)]
    for i in range(n):
        if pick.random() < 0.4:
            usual[i] = pick.choice(ROLES), pick.choice(TEXTS)
    return [(conversation, pick.choice([None, *[i] * 6]), *m) for i, m in enumerate(usual)]


def expected(rows):
    """The report of one conversation from plain rules, with the edits of a search over the whole."""
    rows = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    seen, marks, counts = set(), "", {"b": 0, "d": 0, "t": 0, "": 0}
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\f\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        marks += "x" if fault in ("b", "d") else initial.upper() if fault == "t" else initial
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit = min(filter(None, (cheapest(marks, "", end) for end in ("", "a"))))
    lines, left = [], iter(rows)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            users = sum(not line[0].startswith("s") for line in lines)
            lines.append((role if edit == "K" else ["user", "assistant"][users % 2], text))
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (gaps, counts["b"], counts["d"], counts["t"], illegal, cost, audit, digest), lines


def test_reports_and_repaired_messages_match_plain_rules(spark):
    held = {c: made_up(c, c, 1 + c % 9) for c in range(1, 120)} | {None: made_up(7, None, 6)}
    table = spark.createDataFrame([r for rows in held.values() for r in rows], SCHEMA).repartition(5)
    plans = repairs(table, block=3)  # most conversations take several blocks
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    wanted = {c: expected(rows) for c, rows in held.items()}
    assert found == {c: report for c, (report, _) in wanted.items()}
    lines = {}
    for r in repaired(table, plans).orderBy("conv_id", "position").collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert lines == {c: own for c, (_, own) in wanted.items() if own}


def test_blocks_repair_like_the_whole():
    for seed in range(150):
        rows = made_up(seed, 1, 14)
        wanted, _ = expected(rows)
        for size in (1, 4, 48):
            repair, seen = conversations._Repair(size), set()
            order = sorted(((t, r or "", x or "") for _, t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
            for turn, role, text in order:
                bare = text.rstrip()
                repair.add(turn, role, text, "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
                seen.add((role, text))
            assert repair.result() == wanted


def test_empty_table_long_conversation_and_clashing_columns(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert repairs(table).count() == 0 and repaired(table, repairs(table)).count() == 0
    rows = [(1, i, ["user", "assistant"][i % 2], f"Line {i}.") for i in range(5_000)]
    report = repairs(spark.createDataFrame(rows, SCHEMA).withColumns({"copy": F.lit(1), "fault": F.lit("x"), "cost": F.lit(2)})).first()
    assert report.cost == 0 and report.audit == "K" * 5_000
