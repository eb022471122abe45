import random
import re
from collections import Counter

from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.conftest import ODD_ROWS
from zoneflow.llm.quality_rules import quality_rules

COUNTS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]

PROSE = (
    "The committee met in the old hall on Monday, and it was agreed that the work of the past year is to go on. "
    "Most of the members spoke for the plan; a few asked how it was paid for. In the end the chair thanked everyone "
    "for coming, and the minutes were sent to all of those who had signed the list with an address that could be read."
)


def count(own, text):
    text = text or ""
    words = plain.words(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if plain.words(line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return own, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts_equal_brute_force(spark, odd_docs):
    assert_same_rows(quality_rules(odd_docs).select(COUNTS).collect(), [count(*r) for r in ODD_ROWS])
    rng = random.Random(5)
    pieces = ["a", "b", "c", "#x", "d|e", "\n", "\n", "\r\n", "\t", "　", "\xe9\U0001f600"]
    rows = [(i, "".join(rng.choice(pieces) + rng.choice([" ", ""]) for _ in range(rng.randrange(200)))) for i in range(300)]
    found = quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).select(COUNTS).collect()
    assert_same_rows(found, [count(*r) for r in rows])


def test_prose_stays_and_noise_goes(spark):
    rng = random.Random(6)
    noise = " ".join("".join(rng.choice("0123456789#$%&XYZ") for _ in range(6)) for _ in range(90))
    words = " ".join(rng.choice(["the", "xq", "zvb"]) + str(rng.randrange(99)) * (i % 2) for i in range(400))
    rows = [(1, PROSE), (2, noise), (3, " ".join(PROSE.split()[:40])), (4, (PROSE[:60] + "\n") * 20), (5, words)]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[1] and not kept[2] and not kept[3] and not kept[4]


def test_plan_is_native(odd_docs):
    plan = quality_rules(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "MapInArrow" not in plan and "EvalPython" not in plan


def test_no_rows(odd_docs):
    assert quality_rules(odd_docs.limit(0)).collect() == []
