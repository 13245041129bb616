"""Conversation repair against a search over all edits. All chat turns are made up."""

import hashlib
import itertools
import random
import re

from vitreo.llm.conversations import cheapest_edits, repair_report

ENDS = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if ENDS.search(text) else "truncated")
        seen.add((role, text))
    return faults


def best_repair(rows, faults, inserts=True):
    """Tries every edit of every row, and up to two inserted turns before each and at the end."""
    gaps = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]] if inserts else [[]]
    best = None
    choices = []
    for (role, text), fault in zip(rows, faults):
        late = 5 if fault == "truncated" else 0
        edits = [("D", 2, [])]
        if fault not in ("blank", "duplicate"):
            edits += [("K", late, [(role, text)])] + [("R", 1 + late, [(r, text)]) for r in ("user", "assistant")]
        choices.append([("I" * len(g) + letter, 5 * len(g) + cost, [(r, "") for r in g] + kept)
                        for g in gaps for letter, cost, kept in edits])
    choices.append([("I" * len(g), 5 * len(g), [(r, "") for r in g]) for g in gaps])
    for way in itertools.product(*choices):
        kept = [r for _, _, part in way for r in part]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in kept)):
            found = sum(w[1] for w in way), "".join(w[0] for w in way), kept
            best = found if best is None or found[:2] < best[:2] else best
    return best


def test_letters_equal_a_search_over_all_edits():
    draw = random.Random(3)
    for _ in range(60):
        rows = [(draw.choice(["system", "user", "assistant", "tool"]), draw.choice(["A.", "B!", "cut", " ", "C?"]))
                for _ in range(draw.randint(0, 3))]
        faults = faults_of(rows)
        assert cheapest_edits([(r[:1], f) for (r, _), f in zip(rows, faults)]) == best_repair(rows, faults)[:2]


def test_long_conversations_equal_a_search_that_compares_whole_strings():
    draw = random.Random(8)
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    for shift in (0.02, 0.5):
        rows = [("ua"[i % 2] if draw.random() > shift else draw.choice("suat"), draw.choice(["", "", "", "truncated"]))
                for i in range(300)]
        paths = {"": (0, "")}
        for initial, fault in rows:
            later = {}
            for role, (cost, letters) in paths.items():
                ways = [("D", role, 2)] + [("R", follows[role], 1 + 5 * (fault != ""))]
                if initial == follows[role] or (role, initial) == ("", "s"):
                    ways.append(("K", initial, 5 * (fault != "")))
                for letter, after, more in ways:  # inserting costs more than deleting a neighbour
                    later[after] = min(later.get(after, (cost + more, letters + letter)), (cost + more, letters + letter))
            paths = later
        assert cheapest_edits(rows) == min(paths[role] for role in ("", "a") if role in paths)
    assert cheapest_edits([("u", "")] + [(r, "") for r in "ua" * 200]) == (2, "D" + "K" * 400)


def test_report_equals_the_search_on_odd_rows(spark):
    draw = random.Random(11)
    texts, rows = ["Yes.", "No!", "well", "", " \n", "Why?\t", "é…"], []
    for conv in range(40):
        for turn in range(draw.randint(1, 5)):
            if draw.random() < 0.9:
                rows.append((conv, turn + 2 * (draw.random() < 0.1), draw.choice(["system", "user", "assistant", "", None]),
                             draw.choice([*texts, None])))
    rows += [(100, None, "user", "Hi."), (100, None, "user", "Hi."), (None, 3, "user", "Hi."), (None, 9, "assistant", "Ho.")]
    rows = list({(r[0], r[1]): r for r in rows}.values()) + rows[-4:-2]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    every = spark.createDataFrame([(k,) for k in [*range(40), 77, 100, None]], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns.repartition(7), every).collect()}
    assert len(found) == 43
    for conv, row in found.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        parts = [(r[2] or "", r[3] or "") for r in own]
        faults, numbers = faults_of(parts), [r[1] for r in own if r[1] is not None]
        cost, audit, kept = best_repair(parts, faults, inserts=False)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(parts, parts[1:])]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair_report(none, none).collect() == []
    one = spark.createDataFrame([("a",)], "conv_id string")
    assert [tuple(r)[:8] for r in repair_report(none, one).collect()] == [("a", 0, 0, 0, 0, 0, 0, "")]
