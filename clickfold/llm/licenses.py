"""Recognition of software and content licences from their sentences.

Texts are cut into sentences, each sentence is normalised and searched for the known
licence sentences, and the sequence of identifiers is matched against ordered rules: a rule
holds when its sentences occur in its order, whatever stands between them. A known sentence
may have words before and after it, as in "This project is ...", but no denial. Everything is a
column expression, so a scan is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a licence's name when a text puts itself under it.
#: Further licences may follow the first one, as in "under MIT or Apache-2.0".
_UNDER = ("(?:\\G (?:or |and |under |the |an? )*|(?:licen[cs]ed|released|distributed|published|available|provided|offered|covered|shared) (?:under|by) "
          "(?:either )?(?:of )?(?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?|licen[cs]e (?:identifier )?)")
_LICENSE = "(?: licen[cs]e)?(?! (?:style|like|compatible))"


def _gnu(name: str, short: str, version: str) -> str:
    """A mention of one version of a GNU licence."""
    license_name = f"(?:gnu )?(?:{name} public licen[cs]e(?: {short})?|{short})"
    return f"{_UNDER}(?:version {version} of the {license_name}|{license_name} ?(?:version )?v?{version}(?: 0)?(?! [0-9]))" + _LICENSE


def _gnu_notice(name: str, version: str) -> str:
    return (f"this (?:program|library|file) is free software you can redistribute it and or modify it under the terms of the gnu {name} "
            f"public license as published by the free software foundation either version {version} of the license or at your option "
            "any later version")


_CC = _UNDER + "(?:creative commons|cc)(?: licen[cs]e)? (?:attribution|by) "

#: Identifier -> licence sentence as a pattern over lower-case words and figures parted by single blanks.
SENTENCES = {
    "mit-ref": "released under the mit license",
    "mit-ref-2": _UNDER + "(?:mit|expat)" + _LICENSE,
    "mit-name": "^(?:the )?mit license(?: mit)?$",
    "apache2-ref": _UNDER + "apache(?: software)?(?: licen[cs]e)?(?: version)? v?2(?: 0)?" + _LICENSE,
    "apache2-may-not": "you may not use this file except in compliance with the license",
    "apache2-copy": "you may obtain a copy of the license at",
    "gpl2-ref": _gnu("general", "gpl", "2"),
    "gpl3-ref": _gnu("general", "gpl", "3"),
    "lgpl21-ref": _gnu("lesser general", "lgpl", "2 1"),
    "lgpl3-ref": _gnu("lesser general", "lgpl", "3"),
    "agpl3-ref": _gnu("affero general", "agpl", "3"),
    "gpl2-free": _gnu_notice("general", "2"),
    "gpl3-free": _gnu_notice("general", "3"),
    "lgpl21-free": _gnu_notice("lesser general", "2 1"),
    "lgpl3-free": _gnu_notice("lesser general", "3"),
    "agpl3-free": _gnu_notice("affero general", "3"),
    "gpl-hope": "this (?:program|library|file) is distributed in the hope that it will be useful but without any warranty without even "
                "the implied warranty of merchantability or fitness for a particular purpose",
    "mpl2-ref": _UNDER + "(?:mozilla public licen[cs]e(?: mpl)?|mpl)(?: version)? (?:v ?)?2(?: 0)?" + _LICENSE,
    "mpl2-copy": "if a copy of the mpl was not distributed with this file you can obtain one at https? mozilla org mpl 2 0",
    "cc-by-nc4-ref": _CC + "(?:nc|non ?commercial) 4 0",
    "cc-by4-ref": _CC + "4 0",
    "cc-by-sa4-ref": _CC + "(?:sa|share ?alike) 4 0",
    "bsd3-ref": _UNDER + "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)" + _LICENSE,
    "bsd2-ref": _UNDER + "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)" + _LICENSE,
    "isc-ref": _UNDER + "isc" + _LICENSE,
    "grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction including without "
             "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
             "software and to permit persons to whom the software is furnished to do so subject to the following "
             "conditions",
    "notice": "the above copyright notice and this permission notice shall be included in all copies or substantial "
              "portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
                 "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
                  "the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                   "promote products derived from this software without specific prior written permission",
}

#: Licence -> sequences of sentences, any of which names it.
RULES = {
    "Apache-2.0": [["apache2-ref"], ["apache2-may-not", "apache2-copy"]],
    "BSD-2-Clause": [["bsd2-ref"], ["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd3-ref"], ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]],
    "CC-BY-4.0": [["cc-by4-ref"]],
    "CC-BY-NC-4.0": [["cc-by-nc4-ref"]],
    "CC-BY-SA-4.0": [["cc-by-sa4-ref"]],
    "AGPL-3.0": [["agpl3-ref"], ["agpl3-free", "gpl-hope"]],
    "GPL-2.0": [["gpl2-ref"], ["gpl2-free", "gpl-hope"]],
    "GPL-3.0": [["gpl3-ref"], ["gpl3-free", "gpl-hope"]],
    "LGPL-2.1": [["lgpl21-ref"], ["lgpl21-free", "gpl-hope"]],
    "LGPL-3.0": [["lgpl3-ref"], ["lgpl3-free", "gpl-hope"]],
    "ISC": [["isc-ref"], ["isc-grant"]],
    "MIT": [["mit-ref"], ["mit-ref-2"], ["mit-name"], ["grant", "notice"]],
    "MPL-2.0": [["mpl2-ref"], ["mpl2-copy"]],
}

#: Every known sentence has one of these, so texts without them need no closer look.
STEMS = r"(?i)licen|permission|redistribut|distributed|copyright|under\s+(?:an?\s+|the\s+)?(?:mit|expat|apache|gnu|[al]?gpl|mpl|mozilla|cc|creative|bsd|isc)\b"
#: Sentences end at a stop followed by white space or at a blank line. Colons, semicolons and
#: the marks of comments and lists stand inside licence sentences.
ENDING = r"[.!?]+\s+|\n\s*\n"
_DENIED = "(?<!\\b(?:not|never|longer|yet|not be) )(?<!\\b[a-z]{1,6}n t (?:yet )?)"


def _identifiers(text: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    known = F.lit(rf"\b{_DENIED}(?:{'|'.join(f'(?:{s})' for s in sentences.values())})\b")
    plain = F.transform(F.filter(F.split(text, ENDING), lambda s: s.rlike(STEMS)),
                        lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    found = F.flatten(F.transform(plain, lambda s: F.regexp_extract_all(s, known, F.lit(0))))
    return F.transform(found, lambda s: F.coalesce(*[F.when(s.rlike(f"^(?:{p})$"), F.lit(name)) for name, p in sentences.items()]))


def _holds(marks: Column, sequence: list[str]) -> Column:
    return marks.rlike(".*".join(f";{name};" for name in sequence))


def scan_licenses(docs: DataFrame, text: str = "text", sentences: dict[str, str] | None = None,
                  rules: dict[str, list[list[str]]] | None = None) -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses``: the identifiers found, and the rules that hold.

    A three-clause text also satisfies the two-clause rule; the longer rule then stands alone
    unless the shorter licence is named.
    Null and empty texts have none of either. Other columns pass through; own columns with these two
    names are replaced.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    none = F.array().cast("array<string>")
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("license_sentences", F.when(body.rlike(STEMS), _identifiers(body, sentences)).otherwise(none))
    marks = F.concat(F.lit(";"), F.concat_ws(";;", "license_sentences"), F.lit(";"))
    named = [F.when(_any([_holds(marks, s) for s in sequences]), F.lit(name)) for name, sequences in rules.items()]
    held = F.filter(F.array(*named), lambda name: name.isNotNull())
    extended = F.array_contains(held, "BSD-3-Clause") & ~F.array_contains("license_sentences", "bsd2-ref")
    shorter = F.when(extended, F.array_remove(held, "BSD-2-Clause")).otherwise(held)
    return found.withColumn("licenses", F.when(F.size("license_sentences") > 0, shorter).otherwise(none))


def _any(tests: list[Column]) -> Column:
    result = tests[0]
    for test in tests[1:]:
        result = result | test
    return result


def document_licenses(docs: DataFrame) -> DataFrame:
    """The licences that each document names, and the sentences that show it."""
    return scan_licenses(docs.select("doc_id", "text")).select("doc_id", "licenses", "license_sentences")
