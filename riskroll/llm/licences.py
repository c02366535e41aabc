"""Recognise software and content licences by their sentences.

Texts are cut into sentences and normalised.  Known sentences have identifiers; the sequence of a text's
identifiers is matched against ordered rules, each a run of identifiers that makes up a licence notice.
A run that a rule has taken is not matched again, so rules for longer notices stand first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised sentence: identifier.  Notices of the GNU licences and SPDX lines follow below.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "licensed under the apache license version 2.0 the license": "apache-2.0",
    "licensed under the apache license version 2.0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-use",
    "you may obtain a copy of the license at": "apache-copy",
    "released under the mit license": "mit-name",
    "licensed under the mit license": "mit-name",
    "this project is licensed under the mit license": "mit-name",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this work is licensed under the gnu general public license version 2": "gpl-2",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "distributed under the boost software license version 1.0": "bsl-1.0",
    "licensed under cc by nc 4.0": "cc-by-nc-4.0",
    "licensed under cc by sa 4.0": "cc-by-sa-4.0",
    "licensed under cc by 4.0": "cc-by-4.0",
    "this work is licensed under a creative commons attribution 4.0 international license": "cc-by-4.0",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "cc-by-nc-4.0",
}

#: Licence (SPDX identifier) and the run of sentence identifiers that states it, in the order of matching.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2.0", "apache-use", "apache-copy")),
    ("Apache-2.0", ("apache-2.0",)),
    ("ISC", ("isc-grant",)),
    ("MIT", ("mit-name",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-later",)),
    ("MPL-2.0", ("mpl-2.0",)),
    ("CC-BY-4.0", ("cc-by-4.0",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4.0",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4.0",)),
    ("LGPL-3.0-or-later", ("lgpl-3.0-later",)),
    ("AGPL-3.0-or-later", ("agpl-3.0-later",)),
    ("LGPL-2.1-only", ("lgpl-2.1",)),
    ("LGPL-3.0-only", ("lgpl-3.0",)),
    ("AGPL-3.0-only", ("agpl-3.0",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("bsl-1.0",)),
)

#: GNU licences: what their notices call the work, the licence's name, its version and the identifier.
_GNU = (
    ("program", "general", "2", "gpl-2"),
    ("program", "general", "3", "gpl-3"),
    ("library", "lesser general", "2.1", "lgpl-2.1"),
    ("library", "lesser general", "3", "lgpl-3.0"),
    ("program", "affero general", "3", "agpl-3.0"),
)
for _work, _name, _version, _id in _GNU:
    _notice = (f"this {_work} is free software you can redistribute it and or modify it under the terms of the gnu {_name} "
               f"public license as published by the free software foundation")
    SENTENCES[f"{_notice} either version {_version} of the license or at your option any later version"] = f"{_id}-later"
    SENTENCES[f"{_notice} version {_version} of the license"] = _id

# A line with the SPDX identifier of a licence states it by itself.
_NAMED = list(dict.fromkeys(licence for licence, _ in RULES))
SENTENCES |= {f"spdx license identifier {n.lower().replace('-', ' ')}": f"spdx-{n.lower()}" for n in _NAMED}
RULES += tuple((n, (f"spdx-{n.lower()}",)) for n in _NAMED)

#: Words before which a colon or semicolon doesn't end a sentence of a notice.
_GO_ON = r"you can redistribute|(?:either )?version [0-9]"


def _openings(sentences: dict[str, str]) -> str:
    """The first two words of the known sentences, as at the start of a sentence."""
    return "|".join(sorted({" ".join(s.split()[:2]).capitalize() for s in sentences}))


def normalised_sentences(text: Column, sentences: dict[str, str] = SENTENCES) -> Column:
    """Sentences in lower case, words and version numbers only; comment marks, list marks and quotes go.

    Sentences end with . ! ? : or ; before white space, at web addresses, at empty lines, and where a line
    opens like a known sentence.  Other line breaks are white space, so a wrapped notice is one sentence.
    An SPDX line is a sentence of its own.  The marks in "v. 2.0" and inside GNU notices end none.
    """
    marks = r"[ \t]*+(?:[#*/;%-]{1,3}[ \t]*+)?"
    alone = F.regexp_replace(text, r"SPDX-License-Identifier:([^\n]*+)", "\n\nSPDX-License-Identifier$1\n\n")
    lines = F.regexp_replace(alone, rf"\n{marks}(?=(?:{_openings(sentences)})\b)", "\n\n")
    joined = F.regexp_replace(F.lower(lines), rf"(?<!\n)\n{marks}(?!\n)", " ")
    cut = F.split(joined, rf"(?<!\bv)[.!?:;](?!\W++(?:{_GO_ON}))[^\p{{L}}\p{{N}}\s]*+(?:\s|$)|\n\s*+|https?://\S*+")
    return F.transform(cut, lambda s: F.trim(F.regexp_replace(s, r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))+", " ")))


def _telling_words(sentences: dict[str, str]) -> str:
    """A pattern that every text with a known sentence matches: the longest word of each."""
    return "|".join(sorted({max(re.findall(r"[^\W\d_]+", s) or [""], key=len) for s in sentences}))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: dict[str, str] = SENTENCES, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """Return `id_col`, `sentence_ids` (known sentences in order), `licences` and `unmatched` for every row.

    `licences` are the distinct licences whose rules match, in the order of the rules; `unmatched` are the
    known sentences that no rule has taken, parts of notices that are incomplete.  Null and empty texts
    have empty lists.  Only sentences that are nothing but licence text count.
    """
    names = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    found = F.when(F.lower(text).rlike(_telling_words(sentences)), F.transform(
        F.filter(normalised_sentences(text, sentences), lambda s: s.isin(*sentences)), lambda s: F.element_at(names, s)))
    out = docs.select(docs[id_col].alias("id"), F.coalesce(found, F.array().cast("array<string>")).alias("sentence_ids"))
    # The sequence as text: " a  b ", so that a rule matches whole identifiers and its run can be cut out.
    marks = F.concat_ws("", F.transform("sentence_ids", lambda s: F.concat(F.lit(" "), s, F.lit(" "))))
    ordered = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit("".join(f" {s} " for s in run)).alias("run")) for licence, run in rules))
    matched = F.aggregate(
        ordered, F.struct(marks.alias("rest"), F.array().cast("array<string>").alias("licences")),
        lambda state, rule: F.when(F.contains(state["rest"], rule["run"]), F.struct(
            F.replace(state["rest"], rule["run"], F.lit(" | ")).alias("rest"),
            F.array_union(state["licences"], F.array(rule["licence"])).alias("licences"))).otherwise(state))
    return out.withColumn("m", matched).select(
        F.col("id").alias(id_col), "sentence_ids", F.col("m.licences").alias("licences"),
        F.filter(F.split("m.rest", r"[ |]+"), lambda s: s != "").alias("unmatched"))
