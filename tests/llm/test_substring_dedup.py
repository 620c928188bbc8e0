"""Passage removal against a brute-force pass over all windows of small invented texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from meterlens.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, doc string, places int, n_words string"


def brute_force(rows, window):
    """doc_id -> (words, removed words, kept words), windows compared as tuples."""
    seen, result = {}, {}
    split = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    for d in sorted(split):
        words = split[d]
        for i in range(len(words) - window + 1):
            seen.setdefault(tuple(words[i : i + window]), (d, i))
    for d, words in split.items():
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] != (d, i):
                gone[i : i + window] = [True] * window
        result[d] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    return result


def invented_texts(seed, vocabulary):
    """Random texts that copy passages from each other, with runs of one word among them."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    texts = []
    for _ in range(40):
        text = []
        for _ in range(draw.randint(0, 5)):
            kind = draw.random()
            if kind < 0.4 and texts:
                old = draw.choice(texts)
                at = draw.randint(0, len(old))
                text += old[at : at + draw.randint(1, 60)]
            elif kind < 0.5:
                text += [draw.choice(words)] * draw.randint(1, 260)
            elif kind < 0.6:
                text += [draw.choice(words), draw.choice(words)] * draw.randint(1, 20)
            else:
                text += draw.choices(words, k=draw.randint(1, 80))
        texts.append(text)
    return [(i * 3, "".join(w + draw.choice([" ", "\n", " \t"]) for w in t)) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "vocabulary", "window"), [(1, 400, 20), (2, 3, 20), (3, 60, 5), (4, 8, 50)])
def test_equals_brute_force(spark, seed, vocabulary, window):
    rows = invented_texts(seed, vocabulary)
    expected = brute_force(rows, window)
    docs = spark.createDataFrame([(d, t, "x", 1, "old") for d, t in rows], SCHEMA).repartition(5)
    result = {r["doc_id"]: r for r in remove_repeats(docs, window).collect()}
    assert set(result) == set(expected)
    for d, (n_words, n_removed, kept) in expected.items():
        assert (result[d]["n_words"], result[d]["n_removed"]) == (n_words, n_removed)
        assert result[d]["text"].split() == kept
        if not n_removed:
            assert result[d]["text"] == dict(rows)[d]


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    rows = [(1, None), (2, ""), (3, " \n "), (4, passage), (5, f"new {passage} end"), (None, passage), (6, "é x " + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert result[1]["text"] is None and result[1]["n_words"] == 0
    assert result[3]["text"] == " \n "
    assert result[4]["text"] == passage and result[4]["n_removed"] == 0
    assert result[5]["text"] == "new end" and result[5]["n_removed"] == 25
    assert result[6]["text"].strip() == "é x"
    assert result[None]["n_removed"] == 25


def test_rows_that_share_an_id_keep_their_own_cuts(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(1, passage), (2, f"a b c {passage}"), (2, f"{passage} d"), (2, "other text")]
    result = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"].strip(), r["n_removed"]) for r in result) == [
        (1, passage, 0), (2, "a b c", 20), (2, "d", 20), (2, "other text", 0)
    ]


def test_empty_table(spark):
    result = remove_repeats(spark.createDataFrame([], "doc_id long, text string"))
    assert result.columns == ["doc_id", "text", "n_words", "n_removed"]
    assert result.count() == 0


def test_digest_of_kept_words(spark, tmp_path):
    from meterlens.llm.substring_dedup import substring_dedup

    rows = invented_texts(9, 300) + [(999, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    expected = brute_force(rows, 20)
    for r in substring_dedup(spark, str(tmp_path)).collect():
        n_words, n_removed, kept = expected[r["doc_id"]]
        assert tuple(r)[1:] == (n_words, n_removed, hashlib.sha256(" ".join(kept).encode()).hexdigest())


def test_filter_on_the_result_cuts_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x a b c d e")], "doc_id long, text string")
    left = remove_repeats(docs, 4).filter("n_removed < n_words")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["doc_id"]: r["text"].strip() for r in left.collect()} == {1: "a b c d e", 2: "x"}
