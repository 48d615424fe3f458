"""Recognising licences by the sentences they consist of.

Every sentence of a text is normalised (lower case, only letters and digits, single
spaces) and mapped to the identifier of a known licence sentence.  The identifiers of a
text form a sequence, and licence rules, which are sequences too, are tried on it in
order: what a rule matches is used up, so a short notice inside a longer one does not
count again.  All steps are built-in column functions; no row leaves its partition.

Covered are Apache-2.0, MIT, ISC, 0BSD, BSD-2-Clause, BSD-3-Clause, MPL-2.0, GPL-2.0,
GPL-3.0, LGPL-2.1, LGPL-3.0, AGPL-3.0, CC0-1.0, the Unlicense and the six Creative Commons
licences 4.0: by their usual header or text, by the title of the full text, by short notices
and by SPDX tags.  Texts under other licences, or in other words, have none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence sentences by identifier, normalised; several wordings may share one.
SENTENCES: dict[str, str | tuple[str, ...]] = {
    "apache-header": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "the asf licenses this file to you under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-basis": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "bsd-redistribute": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-as-is": "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v",
    "mpl-copy": tuple(f"if a copy of the mpl was not distributed with this file you can obtain one at {at} mpl 2 0"
                      for at in ("http mozilla org", "https mozilla org", "http www mozilla org", "https www mozilla org")),
    "isc-grant": tuple(f"permission to use copy modify {both} distribute this software for any purpose with or without fee is hereby granted "
                       "provided that the above copyright notice and this permission notice appear in all copies" for both in ("and", "and or")),
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "cc0-title": "cc0 1 0 universal",
    "cc0-waiver": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
}

#: (licence, sentence identifiers in order), the longer rules of a licence before its notices.
RULES = (
    ("Apache-2.0", ("apache-notice", "apache-use", "apache-copy", "apache-basis")),
    ("Apache-2.0", ("apache-header", "apache-copy", "apache-basis")),
    ("Apache-2.0", ("apache-header",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("BSD-3-Clause", ("bsd-redistribute", "bsd-endorse", "bsd-as-is")),
    ("BSD-2-Clause", ("bsd-redistribute", "bsd-as-is")),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("MPL-2.0", ("mpl-subject", "mpl-copy")),
    ("MPL-2.0", ("mpl-subject",)),
    ("MPL-2.0", ("mpl-copy",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("Unlicense", ("unlicense-free",)),
)

#: The GNU licences: identifier, name and version.
_GNU = (("GPL-2.0", "general", "2"), ("GPL-3.0", "general", "3"), ("LGPL-2.1", "lesser general", "2 1"),
        ("LGPL-3.0", "lesser general", "3"), ("AGPL-3.0", "affero general", "3"))
for _id, _name, _version in _GNU:
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_name} public license as published by the free software foundation"
    _known = {"or-later": (f"{_terms} either version {_version} of the license or at your option any later version",),
              "only": tuple(f"{_terms} {x}version {_version}{y}" for x in ("", "in ") for y in ("", " of the license"))}
    for _kind, _wordings in _known.items():
        if (_id, _kind) != ("GPL-3.0", "or-later"):  # gpl-free
            SENTENCES[f"{_id}-{_kind}".lower()] = _wordings
            RULES += ((f"{_id}-{_kind}", (f"{_id}-{_kind}".lower(),)),)

#: What short notices call a licence.
_NAMES = {
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"),
    "MIT": ("mit license", "mit licence", "mit"),
    "ISC": ("isc license",),
    "0BSD": ("zero clause bsd license", "bsd zero clause license"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"),
    "CC0-1.0": ("cc0 1 0", "cc0 1 0 universal", "cc0 license", "creative commons zero v1 0 universal license"),
    "Unlicense": ("unlicense",),
    **{f"CC-{short}-4.0": (f"cc {short.lower().replace('-', ' ')} 4 0", *(f"{a}creative commons attribution {long}4 0 {b}license" for a in ("", "a ") for b in ("", "international ")))
       for short, long in (("BY", ""), ("BY-SA", "sharealike "), ("BY-NC", "noncommercial "), ("BY-ND", "noderivatives "),
                           ("BY-NC-SA", "noncommercial sharealike "), ("BY-NC-ND", "noncommercial noderivatives "))},
}
#: When the full texts of the GNU licences are dated in their titles.
_DATED = {"GPL-2.0": "june 1991", "GPL-3.0": "29 june 2007", "LGPL-2.1": "february 1999", "LGPL-3.0": "29 june 2007", "AGPL-3.0": "19 november 2007"}
SENTENCES["apache-title"] = tuple(f"apache license version 2 0 january 2004{at}" for at in ("", " http www apache org licenses", " https www apache org licenses"))
RULES += (("Apache-2.0", ("apache-title",)),)
for _id, _name, _version in _GNU:
    # The full text ends with the header to put into one's files, which grants nothing here.
    _title, _header = f"{_id}-title".lower(), "gpl-free" if _id == "GPL-3.0" else f"{_id}-or-later".lower()
    SENTENCES[_title] = f"gnu {_name} public license version {_version} {_DATED[_id]}"
    RULES = ((f"{_id}-only", (_title, _header)), *RULES, (f"{_id}-only", (_title,)))
for _id, _name, _version in _GNU:
    _short = _id.split("-")[0].lower()
    _NAMES[f"{_id}-only"] = tuple(f"{title}{_version}{end}" for end in ("", " license") for title in (
        f"gnu {_name} public license version ", f"gnu {_name} public license v", f"{_short}v", f"{_short} v", f"{_short} ", f"{_short} version "))
for _id in dict.fromkeys([*_NAMES, *(licence for licence, _ in RULES)]):
    _tag = re.sub("[^a-z0-9]+", " ", _id.lower())
    SENTENCES[f"{_id}-named".lower()] = (f"spdx license identifier {_tag}", *(
        f"{verb} under {terms}{name}" for verb in ("licensed", "released", "distributed", "published", "available", "made available", "provided")
        for terms in ("", "the ", "the terms of the ") for name in _NAMES.get(_id, ())))
    RULES += ((_id, (f"{_id}-named".lower(),)),)

#: A sentence ends at a stop before white space, and at a line that is empty but for comment marks; not after a holder's name such as "Example Inc.".
_ENDS = r"""(?<=[.!?:])(?<!License-Identifier:)\s+(?![\s*#/;%`'"-]*(?i:nor the name|and contributors|as is))|\n[\s*#/;%-]*\n"""
#: Where known sentences name a holder, and what stands there in SENTENCES.
_HOLDERS = (("^neither the name of .+ nor the names of (?:its|the|their) contributors", "neither the name of the copyright holder nor the names of its contributors"),
            ("^this software is provided by .+ as is and any express", "this software is provided by the copyright holders and contributors as is and any express"))
#: How sentences begin that say the same of a file, a program or a library.
_OPENING = ("^(?:(?:this|the) (?:file|program|library|software|work|code|source code|project|package|module|document|documentation|repository|text|content) "
            "(?:is|are) )?(?:free software (?=you can ))?")


def sentence_ids(text: Column, sentences: dict[str, str | tuple[str, ...]] = SENTENCES) -> Column:
    """The identifiers of the known sentences in ``text``, in order.

    Sentences may run over several lines; where one that does is unknown, its lines are
    looked up singly, as notices often stand on a line without a stop before it.
    """
    names: dict[str, str] = {}
    for name, wordings in sentences.items():
        for sentence in (wordings,) if isinstance(wordings, str) else wordings:
            names.setdefault(re.sub(_OPENING, "", sentence), name)
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))

    def normal(s: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
        for named, known_as in _HOLDERS:
            plain = F.regexp_replace(plain, named, known_as)
        return F.regexp_replace(plain, _OPENING, "")

    def is_known(s: Column) -> Column:
        return s.isin(*names)

    def looked_up(s: Column) -> Column:
        lines = F.when(F.contains(s, F.lit("\n")) & ~is_known(normal(s)), F.transform(F.split(s, "\n"), normal))
        return F.filter(F.coalesce(lines, F.array(normal(s))), is_known)

    return F.transform(F.flatten(F.transform(F.split(text, _ENDS), looked_up)), lambda s: known[s])


def with_licences(docs: DataFrame, text: str = "text", sentences: dict[str, str | tuple[str, ...]] = SENTENCES,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """``docs`` with ``licence_sentences``, the known sentences in order, and ``licences``, those they add up to.

    A rule matches where its sentences follow each other, with unknown sentences in
    between or not.  Licences are in the order of the rules, each once.  Null and empty
    texts have two empty arrays.  Rows are looked at one by one, so repeated rows, null
    ids and further columns make no difference; columns of the two names are replaced.
    """
    found = docs.withColumn("licence_sentences", F.coalesce(sentence_ids(F.col(text), sentences), F.array().cast("array<string>")))
    sequence = F.array_join(F.transform("licence_sentences", lambda s: F.concat(F.lit(" "), s, F.lit(" "))), "")
    matched = []
    for licence, order in rules:
        rule = F.lit("".join(f" {name} " for name in order))
        matched.append(F.when(F.contains(sequence, rule), F.lit(licence)))
        sequence = F.replace(sequence, rule, F.lit(" | "))
    return found.withColumn("licences", F.when(F.size("licence_sentences") > 0, F.array_distinct(F.array_compact(F.array(*matched))))
                            .otherwise(F.array().cast("array<string>")))
