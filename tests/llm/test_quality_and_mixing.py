"""Rule measures and source mixes of small invented tables, checked against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from meterlens.llm.mixing import mix_sources
from meterlens.llm.quality_rules import RULES, ablation, passes, rule_ledger


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [" ".join(draw.choices(["a", "bb", "é漢", "C#", "|", "d\n", "e\x0b", "\x85"], k=draw.randint(0, 90))) for _ in range(150)]
    return [*made, None, "", " ", "one", "one two", "x x x x", "a b c a b c", "\n\na\na\n", "w " * 3000]


def test_measures(spark, texts):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    for r in rule_ledger(docs).collect():
        m = r["measures"]
        found = (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"])
        assert found == measured(texts[r["doc_id"]])
        assert bool(r["failed_rules"] & 1) == (m["n_words"] < 50)
        assert bool(r["failed_rules"] & 2) == (2 * m["n_repeat_words"] > m["n_words"])
        assert r["text"] == texts[r["doc_id"]] and r["words"] == 5


def test_policies_and_ablation(spark):
    ledger = spark.createDataFrame([(0,), (1,), (3,), (2,), (4,), (4,)], "failed_rules long")
    assert ledger.filter(passes("base")).count() == 3
    rows = {r["rule"]: (r["failed"], r["failed_alone"]) for r in ablation(ledger, "web-1").collect()}
    assert rows["few_words"] == (2, 1) and rows["repeated_words"] == (2, 1) and rows["symbols"] == (2, 2)
    assert set(rows) == set(RULES)


def targets_by_rounds(sizes, weights, most):
    """Shares by weight; what is above ``most`` times a source's size is shared again until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        left = total - sum(full.values())
        free = [s for s in order if s not in full]
        level = left / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= {s: most * sizes[s] for s in over}


def test_mix(spark):
    draw = random.Random(8)
    rows = []
    for source, n in (("b", 900), ("a", 15), ("é", 300), (None, 200), ("Z", 2)):
        for _ in range(n):
            rows.append((len(rows), source, "w " * int(draw.paretovariate(1.2) * 10)))
    rows += [(5000, "b", None), (5001, "b", ""), (None, "b", "w " * 12), (5002, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    result = mix_sources(docs).collect()
    assert len(result) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    largest = defaultdict(int)
    for r in result:
        assert r["size"] == (r["text"] or "").count("w") and 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        target[r["source"]] = r["target"]
    assert all(r["source_size"] == sizes[r["source"]] for r in result)
    assert target == pytest.approx(targets_by_rounds(sizes, (5, 2, 1), 3))
    for source in sizes:
        assert abs(taken[source] - target[source]) <= max(0.03 * target[source], largest[source] / 2)
    again = mix_sources(docs.repartition(7)).collect()
    key = lambda r: (str(r["doc_id"]), r["copies"])
    assert sorted(map(key, again)) == sorted(map(key, result))


def test_every_document_is_equally_likely(spark):
    """Sources alike in all but their name draw their own offsets."""
    sizes = [1, 2, 3, 5, 8, 13, 21, 400]
    rows = [(100 * source + i, f"s{source:02}", "w " * size) for source in range(80) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = defaultdict(list)
    for r in mix_sources(docs, (1,), 1.6).select("size", "copies").collect():
        taken[r["size"]].append(r["copies"])
    for size in sizes:
        assert set(taken[size]) == {1, 2}
        assert sum(taken[size]) / 80 == pytest.approx(1.6, abs=0.17)


def test_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "a", "w")], "doc_id long, source string, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = [plan.splitlines()[i + 1 :] for i, line in enumerate(plan.splitlines()) if "Exchange" in line]
    carrying = [lines for lines in below if " AS row#" in next((x for x in lines if "Project" in x), "")]
    assert len(carrying) == 1


def test_copies_follow_the_row_of_sizes(spark):
    """Among documents of different sizes, each takes the whole numbers that its share crosses."""
    sizes = [9, 2, 7, 4, 30, 1, 12]
    docs = spark.createDataFrame([(i, "a", "w " * n) for i, n in enumerate(sizes)] + [(50, "b", "w " * 300)], "doc_id long, source string, text string")
    result = sorted((r["size"], r["copies"], r["target"] / r["source_size"]) for r in mix_sources(docs).filter("source = 'a'").collect())
    rate = result[0][2]
    found = [copies for _, copies, _ in result]
    crossed = lambda offset: [int((i + 1) * rate + offset) - int(i * rate + offset) for i in range(len(sizes))]
    assert found in [crossed(step / 1000) for step in range(1000)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(none).count() == 0
    assert rule_ledger(none).count() == 0
