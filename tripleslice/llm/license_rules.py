"""Licence signatures: ordered rules over normalised words, each gated by a keyword.

Texts are matched as their lower-case words joined by single spaces, so "CC BY-SA 4.0"
reads ``cc by sa 4 0``.  A rule is (label, keyword, pattern, rank).  Rank 1 is a
machine-readable tag, 2 a name with a version or a distinctive clause, 3 a name, 4 a
generic phrase; of two detections where one contains the other, the better rank stays.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    rank: int
    base: bool = False


#: Phrases that are always reported at every place, whatever else covers them.
BASE = [
    Rule("cc-by", "cc", "cc by", 3, True),
    Rule("gpl", "general", "general public license", 3, True),
    Rule("reserved", "reserved", "all rights reserved", 4, True),
]

#: Family: (label, words for its name, versions it was published in).
VERSIONED = [
    ("gpl", "gnu general public licen[cs]e", ("1", "2", "3")),
    ("lgpl", "gnu (?:lesser|library) general public licen[cs]e", ("2", "2 1", "3")),
    ("agpl", "(?:gnu )?affero general public licen[cs]e", ("1", "3")),
    ("gfdl", "gnu free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("apache", "apache (?:software )?licen[cs]e", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse public licen[cs]e", ("1 0", "2 0")),
    ("cddl", "common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("eupl", "european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("osl", "open software licen[cs]e", ("1 0", "2 0", "2 1", "3 0")),
    ("afl", "academic free licen[cs]e", ("1 2", "2 0", "2 1", "3 0")),
    ("artistic", "artistic licen[cs]e", ("1 0", "2 0")),
    ("bsl", "boost software licen[cs]e", ("1 0",)),
    ("ofl", "sil open font licen[cs]e", ("1 0", "1 1")),
    ("lppl", "latex project public licen[cs]e", ("1 0", "1 1", "1 2", "1 3")),
    ("zpl", "zope public licen[cs]e", ("1 1", "2 0", "2 1")),
    ("odbl", "open database licen[cs]e", ("1 0",)),
    ("cecill", "cecill(?: free software)? licen[cs]e", ("1 0", "2 0", "2 1")),
    ("php", "php licen[cs]e", ("3 0", "3 01")),
    ("python", "python software foundation licen[cs]e", ("2",)),
]

#: Tags after "SPDX-License-Identifier", as normalised words, and their labels.
TAGS = {
    "mit": "mit", "mit 0": "mit", "isc": "isc", "zlib": "zlib", "unlicense": "unlicense", "wtfpl": "wtfpl",
    "0bsd": "bsd", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "bsd 4 clause": "bsd", "apache 1 1": "apache-1.1",
    "apache 2 0": "apache-2.0", "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 2 1": "lgpl-2.1", "lgpl 3 0": "lgpl-3",
    "agpl 3 0": "agpl-3", "mpl 2 0": "mpl-2.0", "epl 2 0": "epl-2.0", "cc0 1 0": "cc0", "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0", "bsl 1 0": "bsl-1.0", "artistic 2 0": "artistic-2.0", "ofl 1 1": "ofl-1.1",
    "postgresql": "postgresql", "python 2 0": "python-2", "eupl 1 2": "eupl-1.2", "cddl 1 0": "cddl-1.0",
}

#: Distinctive wording of licences and notices without version families.
WORDING = [
    ("mit", "mit licen[cs]e", 3),
    ("mit", "(?:released|licen[cs]ed|distributed|available) under the (?:terms of the )?mit licen[cs]e", 2),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 2),
    ("mit", "the above copyright notice and this permission notice shall be included", 2),
    ("mit", "x11 licen[cs]e", 3),
    ("isc", "isc licen[cs]e", 3),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", 2),
    ("bsd", "(?:new |modified |simplified |revised )?bsd licen[cs]e", 3),
    ("bsd", "bsd (?:2|3|4) clause(?: licen[cs]e)?", 2),
    ("bsd", "(?:two|three|four) clause bsd(?: licen[cs]e)?", 2),
    ("bsd", "redistribution and use in source and binary forms with or without modification", 2),
    ("bsd", "neither the name of .{1,80}? nor the names of its contributors", 2),
    ("bsd", "redistributions of source code must retain the above copyright notice", 2),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice", 2),
    ("zlib", "zlib licen[cs]e", 3),
    ("zlib", "altered source versions must be plainly marked as such", 2),
    ("unlicense", "this is free and unencumbered software released into the public domain", 2),
    ("wtfpl", "do what the fuck you want to public licen[cs]e", 2),
    ("postgresql", "postgresql licen[cs]e", 3),
    ("ms-pl", "microsoft public licen[cs]e", 3),
    ("ms-rl", "microsoft reciprocal licen[cs]e", 3),
    ("openssl", "openssl licen[cs]e", 3),
    ("beerware", "beerware licen[cs]e", 3),
    ("json", "the software shall be used for good not evil", 2),
    ("ogl", "open government licen[cs]e(?: v ?[123](?: 0)?)?", 3),
    ("cc0", "cc0(?: 1 0)?(?: universal)?", 3),
    ("cc0", "creative commons (?:zero|0|cc0)", 3),
    ("public-domain", "(?:dedicated|released|placed|in) (?:to |into |in )?the public domain", 3),
    ("public-domain", "public domain (?:mark|dedication)(?: 1 0)?", 2),
    ("creative-commons", "creative commons (?:public )?licen[cs]e", 4),
    ("proprietary", "confidential and proprietary", 3),
    ("proprietary", "unauthorized (?:copying|reproduction|distribution)(?: of this file)?", 3),
    ("proprietary", "unauthorised (?:copying|reproduction|distribution)(?: of this file)?", 3),
    ("proprietary", "no part of this (?:publication|book|document|work) may be reproduced", 2),
    ("proprietary", "may not be (?:copied|reproduced|distributed|republished)(?: .{1,60}?)? without (?:prior )?(?:written )?permission", 2),
    ("proprietary", "end user licen[cs]e agreement", 3),
    ("copyright-notice", "copyright (?:c )?(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2})?", 4),
    ("gpl", "gnu (?:gpl|general public licen[cs]e)", 3),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e", 2),
    ("lgpl", "gnu lgpl", 3),
    ("agpl", "gnu agpl", 3),
]

#: Creative Commons terms in the short form and in words.
CC_TERMS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nc": "attribution non ?commercial",
    "by nd": "attribution no ?deriv(?:ative)?s(?: works)?",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def keyword(pattern: str) -> str:
    """The longest word that every match of a pattern holds; words in groups or with optional parts don't count."""
    plain = re.sub(r"\(\?:( ?)[^()]*?( ?)\)\??", lambda m: m[1] or m[2] or "#", pattern)
    while "(" in plain:
        plain = re.sub(r"\([^()]*\)\??", "#", plain)
    plain = re.sub(r"\S* \?\S*", "#", plain)
    return max((w for w in plain.split() if w.isalnum()), key=len)


def _rule(label: str, pattern: str, rank: int) -> Rule:
    return Rule(label, keyword(pattern), pattern, rank)


def rules() -> list[Rule]:
    """All signatures in order: an earlier rule wins between equal detections."""
    found = list(BASE)
    for tag, label in TAGS.items():
        found.append(_rule(label, f"spdx licen[cs]e identifier {tag}(?: only| or later)?", 1))
    for terms, words in CC_TERMS.items():
        label = "cc-" + terms.replace(" ", "-")
        for version in CC_VERSIONS:
            dotted = f"{label}-{version.replace(' ', '.')}"
            found.append(_rule(dotted, f"cc {terms} {version}", 2))
            found.append(_rule(dotted, f"creative commons {words} {version}", 2))
        found.append(_rule(label, f"cc {terms}", 3))
        found.append(_rule(label, f"creative commons {words}", 3))
    for label, name, versions in VERSIONED:
        for version in versions:
            dotted = f"{label}-{version.replace(' ', '.')}"
            found.append(_rule(dotted, f"{name}(?: version)? (?:v ?)?{version}", 2))
            found.append(_rule(dotted, f"{label} (?:version )?(?:v ?)?{version}", 2))
            found.append(_rule(dotted, f"{label}v{version}", 2))
        found.append(_rule(label, name, 3))
    return found + [_rule(*w) for w in WORDING]
