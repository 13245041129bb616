"""Signatures of licences, matched against lower-case words with one space between them.

The order of a table is the priority of its rules: a more exact rule stands before a wider one.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    weight: float


# Sentences that occur in one licence's text or notice only: label, keyword, pattern.
TEXTS = [
    ("agpl-3.0", "affero", r"gnu affero general public license version 3(?: 19 november 2007)?"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public license version 3(?: 29 june 2007)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license version 2 1(?: february 1999)?"),
    ("lgpl-2.0", "library", r"gnu library general public license version 2(?: june 1991)?"),
    ("gpl-3.0", "gnu", r"gnu general public license version 3(?: 29 june 2007)?"),
    ("gpl-2.0", "gnu", r"gnu general public license version 2(?: june 1991)?"),
    ("gfdl", "documentation", r"gnu free documentation license"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify"),
    ("lgpl", "free software", r"this library is free software you can redistribute it and or modify"),
    ("gpl", "gnu", r"you should have received a copy of the gnu general public license"),
    ("apache-2.0", "apache", r"apache license version 2 0(?: january 2004)?"),
    ("apache-2.0", "www apache org", r"www apache org licenses license 2 0"),
    ("apache-1.1", "apache", r"the apache software license version 1 1"),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,120}? may be used to endorse or promote products"),
    ("bsd-2-clause", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "mozilla", r"subject to the terms of the mozilla public license v 2 0"),
    ("epl-2.0", "eclipse", r"terms of the eclipse public license(?: v)? 2 0"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "public domain", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the", r"do what the f\w* you want to public license"),
    ("bsl-1.0", "boost", r"boost software license version 1 0"),
    ("cc0-1.0", "cc0", r"cc0 1 0 universal"),
    ("ofl-1.1", "sil", r"sil open font license version 1 1"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in|is in) the public domain"),
    ("all-rights-reserved", "rights reserved", r"all rights reserved"),
]

# Licences that are named in notices and tags: label, name, and how its tag reads as words. Names
# without the word "license" have their keyword in SHORT_NAMES.
NAMES = [
    ("agpl-3.0", r"(?:gnu )?affero general public license", "agpl 3 0"),
    ("lgpl-3.0", r"(?:gnu )?lesser general public license(?: as published by the free software foundation)? version 3", "lgpl 3 0"),
    ("lgpl-2.1", r"(?:gnu )?lesser general public license(?: as published by the free software foundation)? version 2 1", "lgpl 2 1"),
    ("gpl-3.0", r"(?:gnu )?general public license (?:version |v)?3(?: 0)?", "gpl 3 0"),
    ("gpl-3.0", r"(?:gnu )?gpl (?:version |v)?3(?: 0)?", "gpl 3 0"),
    ("gpl-2.0", r"(?:gnu )?general public license (?:version |v)?2(?: 0)?", "gpl 2 0"),
    ("gpl-2.0", r"(?:gnu )?gpl (?:version |v)?2(?: 0)?", "gpl 2 0"),
    ("apache-2.0", r"apache (?:software )?license (?:version )?2(?: 0)?", "apache 2 0"),
    ("apache-1.1", r"apache (?:software )?license (?:version )?1 1", "apache 1 1"),
    ("mit-0", r"mit no attribution license", "mit 0"),
    ("mit", r"(?:mit|expat|x11) license", "mit"),
    ("bsd-4-clause", r"(?:original|old|4 clause) bsd license", "bsd 4 clause"),
    ("bsd-3-clause", r"(?:new|modified|3 clause|revised) bsd license", "bsd 3 clause"),
    ("bsd-2-clause", r"(?:simplified|freebsd|2 clause) (?:bsd )?license", "bsd 2 clause"),
    ("0bsd", r"(?:zero clause|0 clause) bsd license", "0bsd"),
    ("isc", r"isc license", "isc"),
    ("mpl-2.0", r"mozilla public license (?:version |v )?2 0", "mpl 2 0"),
    ("mpl-1.1", r"mozilla public license (?:version |v )?1 1", "mpl 1 1"),
    ("epl-2.0", r"eclipse public license (?:version |v )?2 0", "epl 2 0"),
    ("epl-1.0", r"eclipse public license (?:version |v )?1 0", "epl 1 0"),
    ("cddl-1.0", r"common development and distribution license", "cddl 1 0"),
    ("cpl-1.0", r"common public license", "cpl 1 0"),
    ("eupl-1.2", r"european union public licen[cs]e", "eupl 1 2"),
    ("artistic-2.0", r"artistic license (?:version )?2 0", "artistic 2 0"),
    ("artistic-1.0", r"artistic license", "artistic 1 0"),
    ("bsl-1.0", r"boost software license", "bsl 1 0"),
    ("busl-1.1", r"business source license", "busl 1 1"),
    ("sspl-1.0", r"server side public license", "sspl 1 0"),
    ("elastic-2.0", r"elastic license", "elastic 2 0"),
    ("zlib", r"zlib(?: libpng)? license", "zlib"),
    ("unlicense", r"the unlicense", "unlicense"),
    ("wtfpl", r"wtfpl", "wtfpl"),
    ("python-2.0", r"python software foundation license", "python 2 0"),
    ("php-3.01", r"php license", "php 3 01"),
    ("postgresql", r"postgresql license", "postgresql"),
    ("ruby", r"ruby license", "ruby"),
    ("openssl", r"openssl license", "openssl"),
    ("ms-pl", r"microsoft public license", "ms pl"),
    ("ms-rl", r"microsoft reciprocal license", "ms rl"),
    ("osl-3.0", r"open software license", "osl 3 0"),
    ("afl-3.0", r"academic free license", "afl 3 0"),
    ("ecl-2.0", r"educational community license", "ecl 2 0"),
    ("upl-1.0", r"universal permissive license", "upl 1 0"),
    ("vim", r"vim license", "vim"),
    ("w3c", r"w3c software(?: notice and)? license", "w3c"),
    ("ncsa", r"(?:university of illinois ncsa|ncsa) open source license", "ncsa"),
    ("ofl-1.1", r"(?:sil )?open font license", "ofl 1 1"),
    ("odbl-1.0", r"open (?:data commons open )?database license", "odbl 1 0"),
    ("odc-by-1.0", r"open data commons attribution license", "odc by 1 0"),
    ("openrail", r"open ?rail(?: m)? license", "openrail"),
    ("llama", r"llama \d community license", "llama"),
    ("gfdl", r"free documentation license", "gfdl 1 3 or later"),
    ("cc0-1.0", r"creative commons zero", "cc0 1 0"),
    ("cc0-1.0", r"cc0", "cc0 1 0"),
    ("cc-by-nc-nd", r"cc by nc nd", "cc by nc nd 4 0"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv\w+", "cc by nc nd 4 0"),
    ("cc-by-nc-sa", r"cc by nc sa", "cc by nc sa 4 0"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike", "cc by nc sa 4 0"),
    ("cc-by-nc", r"cc by nc", "cc by nc 4 0"),
    ("cc-by-nc", r"creative commons attribution non ?commercial", "cc by nc 4 0"),
    ("cc-by-nd", r"cc by nd", "cc by nd 4 0"),
    ("cc-by-nd", r"creative commons attribution no ?deriv\w+", "cc by nd 4 0"),
    ("cc-by-sa", r"cc by sa", "cc by sa 4 0"),
    ("cc-by-sa", r"creative commons attribution share ?alike", "cc by sa 4 0"),
    ("cc-by", r"cc by", "cc by 4 0"),
    ("cc-by", r"creative commons attribution", "cc by 4 0"),
    ("gpl", r"(?:gnu )?general public license", "gpl"),
    ("gpl", r"(?:gnu )?gpl", "gpl"),
    ("apache", r"apache license", "apache"),
    ("bsd", r"bsd license", "bsd"),
]

SHORT_NAMES = ["creative commons", "cc by", "cc0", "gpl", "wtfpl"]


def keyword_of(name: str) -> str:
    return "licen" if "licen" in name else next(k for k in SHORT_NAMES if k in name)


def rules() -> list[Rule]:
    """All rules, first priority first: exact texts, tags, notices that grant a licence, names alone."""
    made = [(label, keyword, pattern, 0.95) for label, keyword, pattern in TEXTS]
    made += [(label, "spdx", rf"spdx license identifier {tag}(?: only| or later)?", 1.0) for label, _, tag in NAMES]
    made += [(label, keyword_of(name), rf"(?:licensed|released|distributed|available|published|redistribute it and or modify it) under"
              rf"(?: the)?(?: terms (?:of|and conditions of))?(?: an?| the)? {name}", 0.9) for label, name, _ in NAMES]
    made += [(label, keyword_of(name), name, 0.6) for label, name, _ in NAMES]
    return [Rule(label, keyword, re.compile(rf"(?<!\S)(?:{pattern})(?!\S)"), weight)
            for label, keyword, pattern, weight in made]
