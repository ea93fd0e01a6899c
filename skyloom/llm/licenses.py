"""Licence notices and texts in documents, by sentence identifiers and ordered rules.

Notices and sentences that are known from licences are recognised by their words,
wherever they stand in a sentence and whatever case, punctuation, line breaks or
comment marks lie between the words.  Each becomes an identifier.  The
identifiers, in text order, are matched against ordered rules: a rule is a
licence and the identifiers that state it, and at each place the first rule that
fits wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Licences by SPDX identifier and the names by which notices call them, normalised.
NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache license v2 0"],
    "MIT": ["mit license", "mit licence", "expat license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3 0", "gnu gpl version 3", "gpl version 3", "gplv3", "gpl v3"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2 0", "gnu gpl version 2", "gpl version 2", "gplv2", "gpl v2"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl version 3", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl version 3", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "ISC": ["isc license"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
    "CC-BY-NC-SA-4.0": ["cc by nc sa 4 0", "creative commons attribution noncommercial sharealike 4 0 international license"],
}
#: Licences of which notices may also allow any later version.
OR_LATER = ["GPL-3.0", "GPL-2.0", "LGPL-3.0", "AGPL-3.0"]
_GNU_TERMS = "free software you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation "
_GNU_LATER = _GNU_TERMS + "either version {} of the license or at your option any later version"
_GNU_ONLY = _GNU_TERMS + "version {} of the license"
_GNU_NAMED = _GNU_TERMS.replace("{}", "{} version {}").rstrip()
_CC_TEXT = "terms and conditions of this creative commons {} 4 0 international public license"

#: Headings and sentences of licence texts, normalised; "..." stands for up to HOLDER_WORDS words, as of the holder's name.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of ... may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "the name of ... may not be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-text": "apache license version 2 0 january 2004",
    "apache-appendix": "appendix how to apply the apache license to your work",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl3-text": "gnu general public license version 3 29 june 2007",
    "gpl2-text": "gnu general public license version 2 june 1991",
    "lgpl3-text": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-text": "gnu affero general public license version 3 19 november 2007",
    "gnu-appendix": "how to apply these terms to your new programs",
    "gpl3-terms": _GNU_LATER.format("general public license", 3),
    "gpl2-terms": _GNU_LATER.format("general public license", 2),
    "lgpl3-terms": _GNU_LATER.format("lesser general public license", 3),
    "agpl3-terms": _GNU_LATER.format("affero general public license", 3),
    "gpl3-only": _GNU_ONLY.format("general public license", 3),
    "gpl2-only": _GNU_ONLY.format("general public license", 2),
    "lgpl3-only": _GNU_ONLY.format("lesser general public license", 3),
    "agpl3-only": _GNU_ONLY.format("affero general public license", 3),
    "gpl3-named": _GNU_NAMED.format("general public license", 3),
    "gpl2-named": _GNU_NAMED.format("general public license", 2),
    "cc0-text": "creative commons legal code cc0 1 0 universal",
    "cc0-waiver": "waived all copyright and related or neighboring rights",
    "cc-by-text": _CC_TEXT.format("attribution"),
    "cc-by-sa-text": _CC_TEXT.format("attribution sharealike"),
    "cc-by-nc-text": _CC_TEXT.format("attribution noncommercial"),
    "cc-by-nd-text": _CC_TEXT.format("attribution noderivatives"),
    "cc-by-nc-sa-text": _CC_TEXT.format("attribution noncommercial sharealike"),
    "mpl-text": "mozilla public license version 2 0 1 definitions",
    "mpl-exhibit": "exhibit a source code form license notice",
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}

#: Most words that "..." stands for in a sentence.
HOLDER_WORDS = 30

#: Licences and the identifiers that state them, in order of preference.  A
#: licence's own text may end with a notice to copy, which is a part of it.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("Apache-2.0", ("apache-text", "apache-appendix", "notice:Apache-2.0", "apache-use")),
    ("Apache-2.0", ("apache-text",)),
    ("Apache-2.0", ("notice:Apache-2.0", "apache-use")),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0", ("gpl3-text", "gnu-appendix", "gpl3-terms")),
    ("GPL-2.0", ("gpl2-text", "gnu-appendix", "gpl2-terms")),
    ("AGPL-3.0", ("agpl3-text", "gnu-appendix", "agpl3-terms")),
    ("GPL-3.0", ("gpl3-text",)),
    ("GPL-2.0", ("gpl2-text",)),
    ("LGPL-3.0", ("lgpl3-text",)),
    ("AGPL-3.0", ("agpl3-text",)),
    ("GPL-3.0-or-later", ("gpl3-terms",)),
    ("GPL-2.0-or-later", ("gpl2-terms",)),
    ("LGPL-3.0-or-later", ("lgpl3-terms",)),
    ("AGPL-3.0-or-later", ("agpl3-terms",)),
    ("GPL-3.0", ("gpl3-only",)),
    ("GPL-2.0", ("gpl2-only",)),
    ("LGPL-3.0", ("lgpl3-only",)),
    ("AGPL-3.0", ("agpl3-only",)),
    ("GPL-3.0", ("gpl3-named",)),
    ("GPL-2.0", ("gpl2-named",)),
    ("CC0-1.0", ("cc0-text",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC-BY-4.0", ("cc-by-text",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-text",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-text",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-text",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-text",)),
    ("MPL-2.0", ("mpl-text", "mpl-exhibit", "mpl-terms")),
    ("MPL-2.0", ("mpl-text",)),
    ("MPL-2.0", ("mpl-terms",)),
    ("Unlicense", ("unlicense",)),
    *((licence, (f"notice:{licence}",)) for licence in [*NAMES, *(f"{licence}-or-later" for licence in OR_LATER)]),
    ("all-rights-reserved", ("reserved",)),
]

_OTHER = re.compile(r"[^a-z0-9]+")
_GROUPS = {name.replace("-", "_"): name for name in SENTENCES}
_NAMED = {name: licence for licence, names in NAMES.items() for name in [*names, _OTHER.sub(" ", licence.lower())]}
#: Identifiers that are also names of other things, as in "published under the MIT Press imprint"; they count in SPDX tags only.
_BARE = {"mit", "isc"}
#: Every known phrase has one of these words, so other texts need not be searched.
_TELLING = r"(?i)under|licen[cs]e|granted|permi|notice|reserved|redistribut|warrant|endorse|unencumbered|waived|legal.code"


def _phrases(texts: Iterable[str]) -> str:
    """A pattern for any of some normalised texts, the longest first."""
    return "(?:" + "|".join(_words(text) for text in sorted(texts, key=len, reverse=True)) + ")"


def _words(text: str) -> str:
    return text.replace("... ", rf"(?:[^\W_]++[\W_]++){{1,{HOLDER_WORDS}}}?").replace(" ", r"[\W_]++")


_NAME = (rf"(?P<name>{_phrases(_NAMED)})(?:\.0)?+(?![^\W_]|\.\d)"
         rf"(?P<later>{_words(' or ')}(?:{_words('at your option ')})?(?:{_words('any ')})?(?:later|newer)(?:{_words(' version')})?(?!\w))?")
_SUBJECT = rf"(?:{_words('this ')}(?:work|file|software|program|library|project|document|article){_words(' is ')})?"
_NOTICE = (rf"(?:(?:made{_words(' ')})?(?:licensed|released|distributed|published|available){_words(' under ')}(?:{_words('the terms of ')})?"
           rf"(?:{_words('either ')}(?:{_words('of ')})?|{_words('both ')})?(?:{_words('the ')}|{_words('a ')})?"
           rf"|(?P<tagged>{_words('spdx license identifier ')}|licen[cs]e[\"']?+[ \t]*+[:=][\W_]*+(?:{_words('osi approved ')})?))")
_STOP = re.compile(r"[.;:!?](?=\s|\Z)")
_SENTENCE = "|".join(f"(?P<{group}>{_words(SENTENCES[name])})" for group, name in sorted(_GROUPS.items(), key=lambda g: -len(SENTENCES[g[1]])))
_KNOWN = re.compile(rf"(?<![^\W_]){_SUBJECT}(?:{_NOTICE}{_NAME}|(?:{_SENTENCE})(?![^\W_]))")
#: A further licence in the same notice.
_ALSO = re.compile(rf"[\W_]++(?:and|or)[\W_]++(?:{_words('the ')}|{_words('a ')})?(?P<first>){_NAME}")


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """The known phrases of a text in order: identifier, start and end in characters."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals become two characters
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    found = []
    for known in _KNOWN.finditer(lowered):
        start, tagged, sentence = known.start(), known["tagged"], _GROUPS.get(known.lastgroup)
        while known:
            end = known.end()
            stop = _STOP.match(lowered, end)
            if sentence:
                name = sentence
            else:
                words = _OTHER.sub(" ", known["name"])
                if words in _BARE and not tagged:
                    break
                licence = _NAMED[words]
                name = f"notice:{licence}" + ("-or-later" if known["later"] and licence in OR_LATER else "")
            found.append((name, start, stop.end() if stop else end))
            known = None if sentence else _ALSO.match(lowered, end)
            start = known.start("first") if known else end
    return found


def licences(text: str) -> Iterator[tuple[str, int, int]]:
    """The licences that a text states: identifier, start and end in characters.

    "All rights reserved" right above a licence's own sentences belongs to its copyright line and is no statement.
    """
    known, at = identifiers(text), 0
    names = [name for name, _, _ in known]
    while at < len(known):
        if names[at] == "reserved" and at + 1 < len(known) and names[at + 1] in SENTENCES and not _OTHER.sub("", text[known[at][2] : known[at + 1][1]].lower()):
            at += 1
            continue
        licence, rule = next(((licence, rule) for licence, rule in RULES if tuple(names[at : at + len(rule)]) == rule), (None, ()))
        if licence:
            yield licence, known[at][1], known[at + len(rule) - 1][2]
        at += max(1, len(rule))


def find_licences(docs: DataFrame) -> DataFrame:
    """Every licence statement in ``docs`` (doc_id, text).

    Returns ``doc_id``, ``licence`` (an SPDX identifier, or
    ``all-rights-reserved``), ``start`` and ``end`` (characters of the text).
    A text that states several licences, or one several times, has several
    rows; null, empty and other texts have none.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *licence) for row, text in enumerate(batch.column("text")) for licence in licences(text.as_py())]
            if found:
                rows, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *map(pa.array, columns)], names=["doc_id", "licence", "start", "end"])

    return docs.select("doc_id", "text").where(F.col("text").rlike(_TELLING)).mapInArrow(run, f"doc_id {id_type}, licence string, start long, end long")
