"""Licence notices planted in other text, with edits, and look-alikes."""

from __future__ import annotations

import random

from aerocast.llm.licenses import TEMPLATES, UNKNOWN, license_notices


def test_finds_families(spark):
    rng = random.Random(1)
    words = "the river runs under a public bridge and this general work of free people in version with use to any".split()
    prose = lambda: " ".join(rng.choices(words, k=30)) + "."
    rows, want = [], set()
    for i, (family, notices) in enumerate(TEMPLATES.items()):
        for k, notice in enumerate(notices):
            n = 2 * i + k
            rows.append((n, "\n".join([prose(), notice.upper() if k else notice, prose()]), "x"))
            want.add((n, 1, family))
    rows += [(100 + i, "\n".join(prose() for _ in range(4)), "x") for i in range(100)]
    rows += [(200, None, "x"), (201, "", "x"), (202, "Licensed under the Village Pump Agreement.", "x"), (None, "Released under the MIT License.", "x"), (203, "river " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string").repartition(3)
    got = {(r.doc_id, r.paragraph, r.family) for r in license_notices(docs).collect()}
    assert want | {(None, 0, "MIT")} == {g for g in got if g[2] != UNKNOWN}
    assert {g[0] for g in got if g[2] == UNKNOWN} == {202}


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:""",
    "GPL": """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or""",
    "unknown": "The work was released under the EUPL. It may be used widely.",
}


def test_wrapped_and_unfamiliar_notices(spark):
    rows = [(k, f"The river was wide.\nIt ran slowly.\n\n{text}\n\nA bridge was\nreleased under it.") for k, text in enumerate(WRAPPED.values())]
    rows.append((9, "A bird was released under a bridge.\nHe lost his driving licence."))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.paragraph, r.family) for r in license_notices(docs).collect())
    assert got == [(k, 3, family) for k, family in enumerate(WRAPPED)]


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
