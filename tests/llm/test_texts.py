"""Quality verdicts, licence scans and toxicity scores. Texts are made up for the tests."""

import random
import re
from collections import Counter

from cases import documents, natural, odd_texts, prose
from pyspark.sql import functions as F

from clickfold.llm.licenses import document_licenses
from clickfold.llm.quality import keep_good, repeated_words, verdicts
from clickfold.llm.toxicity import fit, toxicity_scores


def test_quality(spark):
    texts = odd_texts() + [natural(i, 300) for i in range(20)] + [" ".join(f"{w}$$$" for w in natural(99, 300).split())]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r for r in verdicts(docs).collect()}
    assert len(rows) == len(texts) and not rows[0]["kept"] and rows[0]["base_failed"]
    assert all(rows[i]["kept"] for i in range(len(odd_texts()), len(texts) - 1))
    assert not rows[len(texts) - 1]["kept"] and rows[len(texts) - 1]["n_symbols"] == 900
    assert keep_good(docs).columns == docs.columns and verdicts(documents(spark, [])).count() == 0


def test_quality_of_rare_and_unnamed_languages(spark):
    rare = " ".join(f"{a}{b}" for a in ("talo", "vesi", "kivi", "puu", "yö", "lumi", "metsä", "joki", "tuli", "maa", "kala", "lintu")
                    for b in ("ssa", "sta", "lla", "lta", "lle", "ksi", "tta", "na", "n", "t", "kin", "han"))
    docs = documents(spark, [natural(i, 300) for i in range(20)] + [rare] * 3 + ["word " * 300])
    lang = F.when(F.col("doc_id") == 20, "fi").when(F.col("doc_id") == 21, None).when(F.col("doc_id") == 23, "fi").otherwise("en")
    rows = {r["doc_id"]: r["kept"] for r in verdicts(docs.withColumn("lang", lang)).collect()}
    assert rows == {i: True for i in range(22)} | {22: False, 23: False}


def test_verdicts_depend_on_the_document_alone(spark):
    rng = random.Random(7)
    gibberish = [" ".join("".join(rng.choice("bcdfgklmnoprstuvwz") for _ in range(rng.randint(3, 9))) for _ in range(300)) for _ in range(5)]
    alone = [r["kept"] for r in verdicts(documents(spark, gibberish)).collect()]
    finnish = documents(spark, gibberish * 2, first=100).withColumn("lang", F.lit("fi"))
    rows = verdicts(documents(spark, gibberish + [natural(i, 300) for i in range(9)]).union(finnish)).orderBy("doc_id").collect()
    assert alone == [False] * 5 and [r["kept"] for r in rows] == [False] * 5 + [True] * 19


def test_counts_against_brute_force(spark):
    texts = odd_texts() + [prose(i, 40 + i) + "\n" + prose(i % 3, 9) + "\n \n" + prose(i % 3, 9) + " <a|b> 5% é\x85b" for i in range(30)]
    for r in verdicts(documents(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_repeated_words():
    words = prose(3, 400).encode().split()
    seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    assert repeated_words(words) == len(covered) > 0


def test_licenses(spark):
    texts = [None, "", "Some code.\nReleased under the MIT License.", "No licence here.",
             "You may obtain a copy of the License at\n x. You may not use this file except in compliance with the License.",
             "You may not use this file except in compliance with the License. You may obtain a copy of the License at: x"]
    found = [r["licenses"] for r in document_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[], [], ["MIT"], [], [], ["Apache-2.0"]]


GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_license_notices_plain_and_in_comments(spark):
    notices = {"GPL-3.0": GPL, "MIT": MIT, "Apache-2.0": APACHE, "ISC": ISC, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD_3}
    texts = [t for n in notices.values() for t in (
        n, "/*\n * " + n.replace("\n", "\n * ") + "\n */\nint x;", "# " + n.replace("\n", "\n# "), "// " + n.replace("\n", "\r\n// "))]
    found = [r["licenses"] for r in document_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[name] for name in notices for _ in range(4)]


def test_license_mentions(spark):
    mentions = {
        "This project is licensed under the MIT License.": "MIT", "MIT License\n\nCopyright (c) 2020 Jo": "MIT",
        "The code is available under the terms of the MIT license, see LICENSE.": "MIT", "SPDX-License-Identifier: MIT": "MIT",
        "This file is distributed under the Apache 2.0 license": "Apache-2.0", "License: Apache-2.0": "Apache-2.0",
        "Released under the GNU GPL v3.": "GPL-3.0", "It is licensed under version 3 of the GNU General Public License.": "GPL-3.0",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "Licensed under GPLv3": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Shared under CC BY-SA 4.0 by Jo": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Texts are published under the Creative Commons Attribution-NonCommercial 4.0 licence": "CC-BY-NC-4.0",
        "Licensed under the 3-Clause BSD License": "BSD-3-Clause", "licensed under the BSD 2-Clause license": "BSD-2-Clause",
        "This module is released under the ISC license.": "ISC", "This is not licensed under the MIT License.": None,
        "Licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0", "Released under an MIT-style license": None,
        "Licensed under CC BY-NC-SA 4.0": None, "Released under the GNU GPL, version 2": "GPL-2.0", "Released under LGPL v2.1": "LGPL-2.1",
        "SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0", "Licensed under the Mozilla Public License 2.0": "MPL-2.0",
        "This isn't licensed under the MIT License.": None, "The parts aren\u2019t released under the MIT License": None,
    }
    found = [r["licenses"] for r in document_licenses(documents(spark, list(mentions))).orderBy("doc_id").collect()]
    assert dict(zip(mentions, found)) == {text: [name] if name else [] for text, name in mentions.items()}


def test_every_license_of_a_mention(spark):
    mentions = {
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Released under the MIT license, the GNU GPL v2 and MPL 2.0": ["GPL-2.0", "MIT", "MPL-2.0"], "It isn't released under the MIT License or Apache 2.0": [],
        "Available under the MIT License and the GNU GPL v2 or MPL 2.0.": ["GPL-2.0", "MIT", "MPL-2.0"],
    }
    found = [r["licenses"] for r in document_licenses(documents(spark, list(mentions))).orderBy("doc_id").collect()]
    assert found == list(mentions.values())
    notices = {"GPL-2.0": GPL.replace("version 3", "version 2"), "AGPL-3.0": GPL.replace("GNU General", "GNU Affero General"),
               "LGPL-2.1": GPL.replace("program", "library").replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1"),
               "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n License, v. 2.0. If a copy of the MPL was not "
                          "distributed with this\n file, You can obtain one at https://mozilla.org/MPL/2.0/."}
    found = [r["licenses"] for r in document_licenses(documents(spark, list(notices.values()))).orderBy("doc_id").collect()]
    assert found == [[name] for name in notices]


def test_toxicity(spark):
    texts = [prose(i, 60) + (" grumbleworth" if i % 3 == 0 else "") for i in range(150)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)] + [(3, None)], "doc_id long, toxic int")
    rows = toxicity_scores(documents(spark, texts), labels).collect()
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 150]
    assert len(rows) == 152 and all(r["predicted"] == (r["doc_id"] % 3 == 0) for r in unseen) and len(unseen) > 10
    assert 0 < fit([], []).score("x") < 1 and toxicity_scores(documents(spark, []), labels).count() == 0
