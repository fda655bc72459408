"""Signatures of licence texts and notices, matched on lower-cased words joined by single spaces.

Each rule is (pattern, label, priority, confidence).  A pattern starts with a
plain word, the rule's anchor.  Where detections overlap, a smaller priority
wins.  Families that differ only in version or clause are generated.
"""

from __future__ import annotations

# Phrases that are always reported, whatever else is found around them.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

FULL_TEXT, NAMED_VERSION, NAMED, HINT = 1, 2, 3, 4

FIXED = [
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit", FULL_TEXT, 0.95),
    ("permission to use copy modify and (?:or )?distribute this software", "isc", FULL_TEXT, 0.9),
    ("redistribution and use in source and binary forms with or without modification", "bsd", FULL_TEXT, 0.95),
    ("neither the name of .{1,80}? nor the names of its contributors", "bsd-3-clause", FULL_TEXT, 0.9),
    ("unless required by applicable law or agreed to in writing software distributed under the license", "apache-2.0", FULL_TEXT, 0.95),
    ("this is free and unencumbered software released into the public domain", "unlicense", FULL_TEXT, 0.98),
    ("this program is free software you can redistribute it and or modify it", "gpl", FULL_TEXT, 0.9),
    ("this library is free software you can redistribute it and or modify it", "lgpl", FULL_TEXT, 0.9),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-2.0", FULL_TEXT, 0.95),
    ("this software is provided as is without any express or implied warranty", "zlib", FULL_TEXT, 0.7),
    ("do what the fuck you want to public license", "wtfpl", FULL_TEXT, 0.98),
    ("above copyright notice and this permission notice shall be included in all copies", "mit", FULL_TEXT, 0.9),
    ("redistributions of source code must retain the above copyright notice", "bsd", FULL_TEXT, 0.9),
    ("redistributions in binary form must reproduce the above copyright notice", "bsd", FULL_TEXT, 0.9),
    ("advertising materials mentioning features or use of this software must display the following acknowledgement", "bsd-4-clause", FULL_TEXT, 0.95),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache-2.0", FULL_TEXT, 0.98),
    ("licensed to the apache software foundation asf under one or more contributor license agreements", "apache-2.0", FULL_TEXT, 0.95),
    ("gnu general public license as published by the free software foundation", "gpl", FULL_TEXT, 0.95),
    ("gnu lesser general public license as published by the free software foundation", "lgpl", FULL_TEXT, 0.95),
    ("gnu affero general public license as published by the free software foundation", "agpl", FULL_TEXT, 0.95),
    ("remote network interaction use with the gnu general public license", "agpl-3", FULL_TEXT, 0.95),
    ("permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", "gfdl", FULL_TEXT, 0.98),
    ("copy of the mpl was not distributed with this file", "mpl-2.0", FULL_TEXT, 0.95),
    ("contents of this file are subject to the mozilla public license version 1 1", "mpl-1.1", FULL_TEXT, 0.98),
    ("contents of this file are subject to the terms of the common development and distribution license", "cddl", FULL_TEXT, 0.95),
    ("accompanying materials are made available under the terms of the eclipse public license", "epl", FULL_TEXT, 0.95),
    ("anyone is free to copy modify publish use compile sell or distribute this software", "unlicense", FULL_TEXT, 0.98),
    ("origin of this software must not be misrepresented", "zlib", FULL_TEXT, 0.95),
    ("altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "zlib", FULL_TEXT, 0.95),
    ("permission is hereby granted free of charge to any person or organization obtaining a copy", "bsl-1.0", FULL_TEXT, 0.95),
    ("waived all copyright and related or neighboring rights", "cc0", FULL_TEXT, 0.95),
    ("everyone is permitted to copy and distribute verbatim or modified copies of this license document", "wtfpl", FULL_TEXT, 0.95),
    ("boost software license", "bsl-1.0", NAMED, 0.9),
    ("python software foundation license", "psf", NAMED, 0.9),
    ("academic free license", "afl", NAMED, 0.9),
    ("open font license", "ofl", NAMED, 0.9),
    ("sil open font license", "ofl", NAMED, 0.9),
    ("server side public license", "sspl", NAMED, 0.9),
    ("business source license", "busl", NAMED, 0.9),
    ("public domain", "public-domain", HINT, 0.4),
    ("dedicated to the public domain", "public-domain", NAMED, 0.8),
    ("no rights reserved", "cc0", NAMED, 0.7),
    ("some rights reserved", "some-rights", HINT, 0.5),
    ("proprietary and confidential", "proprietary", NAMED, 0.8),
    ("copyright (?:c )?(?:19|20)[0-9]{2}", "copyright", HINT, 0.4),
    ("licensed under", "licensed", HINT, 0.3),
    ("license mit", "mit", NAMED, 0.8),
    ("mit license", "mit", NAMED, 0.9),
    ("isc license", "isc", NAMED, 0.9),
    ("zlib license", "zlib", NAMED, 0.9),
    ("x11 license", "x11", NAMED, 0.9),
]

# Family name as written, short name, versions.
VERSIONED = [
    ("apache license", "apache", ("1.0", "1.1", "2.0")),
    ("apache", "apache", ("1.0", "1.1", "2.0")),
    ("gnu general public license", "gpl", ("1", "2", "2.0", "3", "3.0")),
    ("gnu lesser general public license", "lgpl", ("2.1", "3", "3.0")),
    ("gnu library general public license", "lgpl", ("2", "2.0")),
    ("gnu affero general public license", "agpl", ("3", "3.0")),
    ("gnu free documentation license", "gfdl", ("1.1", "1.2", "1.3")),
    ("gpl", "gpl", ("1", "2", "2.0", "3", "3.0")),
    ("lgpl", "lgpl", ("2", "2.0", "2.1", "3", "3.0")),
    ("agpl", "agpl", ("1", "1.0", "3", "3.0")),
    ("mozilla public license", "mpl", ("1.0", "1.1", "2.0")),
    ("mpl", "mpl", ("1.0", "1.1", "2.0")),
    ("eclipse public license", "epl", ("1.0", "2.0")),
    ("epl", "epl", ("1.0", "2.0")),
    ("common development and distribution license", "cddl", ("1.0", "1.1")),
    ("cddl", "cddl", ("1.0", "1.1")),
    ("european union public licen[cs]e", "eupl", ("1.0", "1.1", "1.2")),
    ("eupl", "eupl", ("1.0", "1.1", "1.2")),
    ("artistic license", "artistic", ("1.0", "2.0")),
    ("open software license", "osl", ("1.0", "2.0", "2.1", "3.0")),
    ("open database license", "odbl", ("1.0",)),
    ("llama community license", "llama", ("2", "3")),
]

# Identifiers as they follow "SPDX-License-Identifier:".
IDENTIFIERS = (
    "0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 "
    "CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 "
    "GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA ODbL-1.0 "
    "OFL-1.1 OSL-3.0 PostgreSQL PSF-2.0 SSPL-1.0 Unlicense UPL-1.0 WTFPL X11 Zlib"
).lower().split()

CREATIVE_COMMONS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def license_rules() -> list[tuple[str, str, int, float]]:
    """All rules, generated families included; over 200."""
    rules = list(FIXED)
    for name, short, versions in VERSIONED:
        rules.append((name, short, NAMED, 0.8 if " " in name else 0.6))
        for version in versions:
            words = version.replace(".", " ")
            rules.append((f"{name} (?:version |v ?)?{words}", f"{short}-{version}", NAMED_VERSION, 0.95))
            rules.append((f"{name} (?:version |v ?)?{words} (?:only|or (?:any )?later(?: version)?)", f"{short}-{version}", FULL_TEXT, 0.97))
            if " " not in name:  # written as one word, like GPLv3 or GPL3
                for joined in (f"{name}v{words}", f"{name}{words}"):
                    rules.append((joined, f"{short}-{version}", NAMED_VERSION, 0.95))
                    rules.append((f"{joined} (?:only|or (?:any )?later(?: version)?)", f"{short}-{version}", FULL_TEXT, 0.97))
    for identifier in IDENTIFIERS:
        words = identifier.replace("-", " ").replace(".", " ")
        rules.append((f"spdx license identifier {words}(?: only| or later)?", identifier, FULL_TEXT, 0.99))
    for clauses in ("2", "3", "4"):
        rules.append((f"bsd {clauses} clause", f"bsd-{clauses}-clause", NAMED_VERSION, 0.95))
    rules.append(("bsd license", "bsd", NAMED, 0.85))
    for short, spelled in CREATIVE_COMMONS.items():
        label = "cc-" + short.replace(" ", "-")
        rules.append((f"cc {short}", label, NAMED, 0.85))
        rules.append((f"creative commons {spelled}", label, NAMED, 0.9))
        for version in CREATIVE_COMMONS_VERSIONS:
            words = version.replace(".", " ")
            rules.append((f"cc {short} {words}", f"{label}-{version}", NAMED_VERSION, 0.95))
            rules.append((f"creative commons {spelled} {words}", f"{label}-{version}", NAMED_VERSION, 0.97))
    return rules


# A document without any of these words has no detection and is not looked at further.
KEYWORDS = (
    "licen[cs]ed?|copyright|reserved|cc|commons|(?:gpl|lgpl|agpl|mpl|epl|cddl|eupl|apache)(?:v?[0-9])?|gfdl|mozilla|bsd|"
    "domain|proprietary|permission|redistribut(?:e|ion)|software|contributors"
)
