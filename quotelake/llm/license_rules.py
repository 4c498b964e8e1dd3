"""Signature rules for licence statements, in order of priority.

Rules match a text reduced to its lower-case words with single spaces between them, so ``CC-BY 4.0``
reads ``cc by 4 0``. Each rule has a keyword that must occur before its pattern is tried.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    certainty: float


#: Creative Commons elements: short form, label and long form.
CC_KINDS = [
    ("by nc sa", "cc-by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by nc nd", "cc-by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?"),
    ("by nc", "cc-by-nc", "attribution non ?commercial"),
    ("by sa", "cc-by-sa", "attribution share ?alike"),
    ("by nd", "cc-by-nd", "attribution no ?deriv(?:ative)?s(?: works)?"),
    ("by", "cc-by", "attribution"),
]
CC_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]
#: GNU licences: short form and what stands before "general public license".
GNU_KINDS = [("agpl", "affero "), ("lgpl", "(?:lesser|library) "), ("gpl", "")]
GNU_VERSIONS = ["1", "2", "2 1", "3"]
#: Licences known by a name and numbered versions: label, keyword, name, versions.
NAMED = [
    ("apache", "apache", "apache(?: software)?(?: public)? licen[sc]e", ["1 0", "1 1", "2 0"]),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", "eclipse public licen[sc]e", ["1 0", "2 0"]),
    ("cddl", "common development", "common development and distribution licen[sc]e", ["1 0", "1 1"]),
    ("eupl", "european", "european union public licen[sc]e", ["1 0", "1 1", "1 2"]),
    ("ofl", "open font", "(?:sil )?open font licen[sc]e", ["1 0", "1 1"]),
    ("osl", "open software", "open software licen[sc]e", ["1 0", "2 0", "2 1", "3 0"]),
    ("afl", "academic free", "academic free licen[sc]e", ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("artistic", "artistic", "artistic licen[sc]e", ["1 0", "2 0"]),
    ("odbl", "open database", "open database licen[sc]e", ["1 0"]),
    ("odc-by", "open data commons", "open data commons attribution licen[sc]e", ["1 0"]),
    ("gfdl", "free documentation", "gnu free documentation licen[sc]e", ["1 1", "1 2", "1 3"]),
    ("bsl", "boost", "boost software licen[sc]e", ["1 0"]),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", []),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", []),
    ("cpl", "common public", "common public licen[sc]e", ["1 0"]),
    ("ogl", "open government", "open government licen[sc]e", ["1 0", "2 0", "3 0"]),
    ("lppl", "latex", "latex project public licen[sc]e", ["1 0", "1 1", "1 2", "1 3", "1 3a", "1 3c"]),
    ("python", "python software", "python software foundation licen[sc]e", ["2"]),
    ("cecill", "cecill", "cecill(?: free software)?(?: licen[sc]e)?", ["1 0", "1 1", "2 0", "2 1"]),
]
#: Identifiers after "SPDX-License-Identifier:" that no other rule knows without the word "license".
SPDX = ["mit", "isc", "zlib", "unlicense", "wtfpl"]
#: Single signatures: label, keyword, pattern, certainty.
SINGLE = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("zlib", "provided as is", "this software is provided as is without any express or implied warranty", 0.8),
    ("unlicense", "public domain", "free and unencumbered software released into the public domain", 1.0),
    ("bsd-2-clause", "bsd", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[sc]e)?", 1.0),
    ("bsd-3-clause", "bsd", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)(?: licen[sc]e)?", 1.0),
    ("bsd-4-clause", "bsd", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: licen[sc]e)?", 1.0),
    ("bsd-0-clause", "bsd", "(?:bsd (?:0|zero) clause|(?:0|zero) clause bsd)(?: licen[sc]e)?", 1.0),
    ("bsd-0-clause", "0bsd", "0bsd(?: licen[sc]e)?", 1.0),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e", 0.9),
    ("mit", "mit licen", "(?:the )?mit licen[sc]e", 0.9),
    ("mit", "mit style", "mit style licen[sc]e", 0.9),
    ("mit", "expat licen", "(?:the )?expat licen[sc]e", 0.9),
    ("mit", "licensed under", "licensed under(?: the)? mit", 0.9),
    ("isc", "isc", "isc licen[sc]e", 0.9),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", 0.9),
    ("unlicense", "unlicense", "(?:the )?unlicense", 0.9),
    ("wtfpl", "public license", "do what the f\\S+ you want to public license", 1.0),
    ("wtfpl", "wtfpl", "wtfpl", 0.9),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", 1.0),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?", 1.0),
    ("cc0", "creative commons", "creative commons (?:cc0|zero|public domain dedication)(?: 1 0)?(?: universal)?", 1.0),
    ("public-domain", "public domain", "(?:dedicated|released|placed) (?:in )?(?:to|into|in) the public domain", 0.9),
    ("public-domain", "public domain", "(?:is|are) (?:now )?in the public domain", 0.8),
    ("proprietary", "proprietary", "proprietary and confidential", 0.9),
    ("proprietary", "permission", "(?:may not be|do not) (?:reproduced?|copy|distributed?|republish(?:ed)?) without (?:the )?(?:prior |express )*(?:written )?permission", 0.9),
    ("proprietary", "no right", "no rights? (?:is|are) granted", 0.7),
    ("creative-commons", "creative commons", "creative commons(?: licen[sc]e)?", 0.7),
    ("open-source", "open source", "open source licen[sc]e", 0.5),
    ("licensed", "is licen", "(?:this|the) (?:work|text|software|content|material|document|file) is licen[sc]ed under", 0.4),
    ("copyright", "copyright", "copyright(?: c| by)* (?:19|20)\\d\\d", 0.6),
    ("copyright", "copyright", "copyright(?:ed)? (?:by|notice|holders?|owners?)", 0.5),
]
#: Phrases that are counted wherever their words stand, whatever other rules find there.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def signature_rules() -> list[Rule]:
    """All rules, the most specific first: numbered versions, then names, then single signatures."""
    numbered, named = [Rule(name, "spdx", f"spdx license identifier {name}", 1.0) for name in SPDX], []
    published = "(?: as published by the free software foundation)?(?: either)?"
    for short, label, long in CC_KINDS:
        for version in CC_VERSIONS:
            numbered.append(Rule(f"{label}-{version.replace(' ', '.')}", "cc", f"cc {short} {version}", 1.0))
            numbered.append(Rule(
                f"{label}-{version.replace(' ', '.')}", "creative commons",
                f"creative commons {long}(?: (?:un|inter)[a-z]+)?(?: licen[sc]e)?(?: version)? {version}", 1.0,
            ))
            numbered.append(Rule(f"{label}-{version.replace(' ', '.')}", "creativecommons", f"creativecommons org licen[sc]es {short} {version}", 1.0))
        named.append(Rule(label, "creativecommons", f"creativecommons org licen[sc]es {short}", 0.9))
        named.append(Rule(label, "cc", f"cc {short}", 0.9))
        named.append(Rule(label, "creative commons", f"creative commons {long}", 0.9))
    for short, before in GNU_KINDS:
        long = f"(?:gnu )?{before}general public licen[sc]e"
        for version in GNU_VERSIONS:
            exact = f"{version}(?: 0)?"
            label = f"{short}-{version.replace(' ', '.')}"
            numbered.append(Rule(f"{label}-or-later", "general public", f"{long}{published}(?: version| v)? {exact}(?: of the licen[sc]e)? or(?: at your option)?(?: any)? later(?: version)?", 1.0))
            numbered.append(Rule(f"{label}-or-later", short, f"{short}(?: version| v)? ?v?{exact} or later", 1.0))
            numbered.append(Rule(label, "general public", f"{long}{published}(?: version| v)? {exact}", 1.0))
            numbered.append(Rule(label, short, f"{short}(?: version| v)? ?v?{exact}(?: only)?", 1.0))
        named.append(Rule(short, "general public", long, 0.9))
        named.append(Rule(short, short, f"(?:gnu )?{short}(?: licen[sc]e)?", 0.8))
    for label, keyword, name, versions in NAMED:
        for version in versions:
            numbered.append(Rule(f"{label}-{version.replace(' ', '.')}", keyword, f"{name}(?: version| v)? {version}", 1.0))
            numbered.append(Rule(f"{label}-{version.replace(' ', '.')}", f"{label.replace('-', ' ')} ", f"{label.replace('-', ' ')}(?: version| v)? {version}", 0.9))
        named.append(Rule(label, keyword, name, 0.9))
    return [*numbered, *named, *(Rule(*s) for s in SINGLE)]
