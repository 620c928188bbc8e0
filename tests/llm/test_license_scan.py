"""Licence notices planted in invented texts, among them wordings the classifier never saw."""

from __future__ import annotations

import random

from meterlens.llm.license_scan import find_licenses, train

PLANTED = {
    "mit": "This library is released under the MIT License.",
    "apache": "licensed under the apache license, version 2.0",
    "gpl": "This document is licensed under the GNU General Public License, version 3",
    "creative-commons": "Text: licensed under CC BY-NC 4.0.",
    "bsd": "Released under the BSD 3-Clause License (see file).",
}


def test_finds_planted_notices_only(spark):
    draw = random.Random(2)
    words = ["the", "of", "under", "this", "is", "terms", "version", "source", "meter", "public", "work", "hour", "energy", "permission", "3"]
    text = lambda: "\n".join(" ".join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(6))
    rows = [(i, text(), "x") for i in range(300)]
    planted = {1000 + i: f for i, f in enumerate(PLANTED)}
    rows += [(d, f"{text()}\n{PLANTED[f]}\n{text()}", "y") for d, f in planted.items()]
    rows += [(2000, None, ""), (2001, "", ""), (2002, "\n\n", ""), (2003, "word " * 50_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = find_licenses(docs, train(docs)).collect()
    assert {r["doc_id"]: r["family"] for r in found} == planted
    assert all(r["paragraph"] == 6 and r["text"] == PLANTED[r["family"]] for r in found)


WRAPPED = {
    "bsd": [
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "Redistribution and use in source and binary forms, with or without modification,\nare permitted provided that the following conditions are met:",
        " * Redistribution and use\n * in source and binary\n * forms, with or without\n * modification, are permitted\n * provided that the following\n * conditions are met.",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files (the \"Software\"),",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by",
        "This work is licensed under the\nGNU General Public\nLicense, version 3.",
    ],
}


def test_finds_wrapped_notices_once_at_their_first_line(spark):
    draw = random.Random(3)
    words = ["the", "of", "under", "this", "is", "terms", "version", "source", "meter", "public", "are", "hour", "that", "permission", "and"]
    text = lambda: "\n".join(" ".join(draw.choices(words, k=draw.randint(5, 15))) for _ in range(6))
    notices = [(f, n) for f, several in WRAPPED.items() for n in several]
    rows = [(i, text()) for i in range(100)]
    rows += [(1000 + i, f"{text()}\n{n}\n{text()}") for i, (_, n) in enumerate(notices)]
    rows += [(2000 + i, n) for i, (_, n) in enumerate(notices)]
    rows += [(3000, "\n".join([WRAPPED["bsd"][1]] * 3)), (3001, WRAPPED["bsd"][1].replace("\n", "\n\n"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in find_licenses(docs, train(docs)).collect())
    expected = [(1000 + i, 6, f) for i, (f, _) in enumerate(notices)] + [(2000 + i, 0, f) for i, (f, _) in enumerate(notices)]
    assert found == expected + [(3000, line, "bsd") for line in (0, 2, 4)]


#: Made-up sentences that share many words with notices.
ORDINARY = [
    "The court released its opinion under seal; the driver had no license and the MIT professor testified.",
    "Fishing boats are licensed under the harbour act, version 2.0 of which the council passed in spring.",
    "He was released under the terms of the bail and lost his license.",
    "The identifier on the license of the van was MIT 204, not SPDX.",
]
TAGS = {"SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache", "Licensed under the ISC license": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense"}


def test_tags_are_found_and_ordinary_sentences_are_not(spark):
    draw = random.Random(4)
    words = ["the", "of", "under", "this", "is", "terms", "version", "source", "license", "mit", "released", "project", "licensed", "permission", "and"]
    rows = [(i, " ".join(draw.choices(words + [f"w{k}" for k in range(60)], k=draw.choice([20, 1000])))) for i in range(200)]
    rows += [(1000 + i, text) for i, text in enumerate(ORDINARY)] + [(2000 + i, text) for i, text in enumerate(TAGS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in find_licenses(docs, train(docs)).collect()}
    assert found == {2000 + i: family for i, family in enumerate(TAGS.values())}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert find_licenses(none, train(none)).count() == 0
