"""License text templates for common licenses, keyed by SPDX identifier.

Braces mark the required phrases that distinguish a license from similar ones. A match must contain them exactly.
"""

from __future__ import annotations

import re
from importlib.resources import files

UNKNOWN = "unknown"
PROPRIETARY = "LicenseRef-Proprietary"

# Common aliases for each license in one-line notices, in addition to its SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "MIT-0": ["MIT No Attribution License"],
    "0BSD": ["Zero-Clause BSD License"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["4-Clause BSD License", "Original BSD License"],
    "ISC": [],
    "Zlib": ["zlib/libpng License"],
    "Unlicense": ["Unlicense"],
    "WTFPL": ["WTFPL"],
    "CC0-1.0": ["CC0"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
}
# License family -> (versions, unversioned names).
FAMILIES = {
    "Apache": (["1.0", "1.1", "2.0"], ["Apache License", "Apache Software License"]),
    "GPL": (["1.0", "2.0", "3.0"], ["GNU General Public License", "GNU GPL", "GPL"]),
    "LGPL": (
        ["2.0", "2.1", "3.0"],
        ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    ),
    "AGPL": (["3.0"], ["GNU Affero General Public License", "GNU AGPL", "AGPL"]),
    "GFDL": (["1.1", "1.2", "1.3"], ["GNU Free Documentation License", "GFDL"]),
    "MPL": (["1.0", "1.1", "2.0"], ["Mozilla Public License", "MPL"]),
    "EPL": (["1.0", "2.0"], ["Eclipse Public License"]),
    "EUPL": (["1.1", "1.2"], ["European Union Public License", "EUPL"]),
    "CDDL": (["1.0", "1.1"], ["Common Development and Distribution License", "CDDL"]),
    "BSL": (["1.0"], ["Boost Software License"]),
    "Artistic": (["2.0"], ["Artistic License"]),
}
# Creative Commons license types and versions.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
# One-line notice templates, formatted with a license name or an SPDX identifier.
NAME_NOTICE_TEMPLATES = ("{under %s}", "under the terms of {%s}")
ID_NOTICE_TEMPLATES = (
    "{SPDX-License-Identifier: %s}",
    "{License: %s}",
    "{licensed under %s}",
    "{under the %s License}",
)

_MIT = """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and
associated documentation files (the "Software"), {to deal in the Software} without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee}
is hereby"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions {in binary form
must reproduce} the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote} products derived from this software without specific prior written permission."""
_ADVERTISING = """{All advertising materials} mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s
Public License} as published by the Free Software {Foundation, %s version %s}"""
_GNU_KINDS = [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.0", "Lesser General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]

# Grant clauses from short licenses and from file headers.
PASSAGES = {
    PROPRIETARY: "{All rights reserved}.",
    "MIT": _MIT
    + """ so, subject to the following conditions: The above copyright notice and {this permission
        notice} shall be included in all copies or substantial portions of the Software.""",
    "MIT-0": _MIT + ' {so. The Software is provided} "as is".',
    "ISC": _ISC
    + """ {granted, provided that} the above copyright notice and this permission notice appear in
        all copies.""",
    "0BSD": _ISC + ' {granted. The software is provided} "as is".',
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} 3. {_NO_ENDORSEMENT}",
    "BSD-4-Clause": f"{_BSD} 3. {_ADVERTISING} 4. {_NO_ENDORSEMENT}",
    "Apache-1.1": _BSD
    + """ 3. The {end-user documentation} included with the redistribution, if any, must include
        the following acknowledgment: "This product includes software developed by the {Apache Software
        Foundation}." """,
    "Apache-2.0": """Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this
        file except in compliance with the License.""",
    "MPL-1.1": "The contents of this file are subject to the {Mozilla Public License Version 1.1}.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    "AGPL-3.0": "{GNU Affero General Public License, Version 3, 19 November 2007}",
    "BSL-1.0": """Permission is hereby granted, free of charge, to any {person or organization} obtaining a copy of the
        software and accompanying documentation {covered by this license} (the "Software") to use, reproduce,
        display, distribute, execute, and transmit the Software""",
    "Zlib": """Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to {alter it and redistribute it freely}, subject to the following restrictions:""",
    "Unlicense": "This is {free and unencumbered software} released into the public domain.",
}
# Titles of the long licenses whose full texts are bundled in the license_texts directory.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "Artistic License",
    "CC0-1.0": "CC0 1.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


def load_full_text(spdx_id: str) -> str:
    """Load the full text of a license in ``TITLES``, marking its title as a required phrase."""
    text = (files(__package__) / "license_texts" / f"{spdx_id}.txt").read_text(
        encoding="utf-8"
    )
    title_pattern = r"\s+".join(map(re.escape, TITLES[spdx_id].split()))
    return re.sub(title_pattern, r"{\g<0>}", text, count=1, flags=re.IGNORECASE)


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in (license ID, template) pairs: full texts, grant clauses and one-line notices."""
    families = FAMILIES | {
        f"CC-{code}": (
            CREATIVE_COMMONS_VERSIONS,
            [f"CC {code}", f"Creative Commons {title}"],
        )
        for code, title in CREATIVE_COMMONS.items()
    }
    aliases = [(key, name) for key, names in LICENSE_NAMES.items() for name in names]
    for family, (versions, names) in families.items():
        aliases += [
            (f"{family}-{version}", f"{name} {version}")
            for version in versions
            for name in names
        ]
    notices = [
        (key, fmt % key)
        for key in dict.fromkeys([*LICENSE_NAMES, *TITLES, *dict(aliases)])
        for fmt in ID_NOTICE_TEMPLATES
    ]
    aliases += [(UNKNOWN, name) for _, names in families.values() for name in names]
    notices += [
        (key, fmt % name) for key, name in aliases for fmt in NAME_NOTICE_TEMPLATES
    ]
    notices += [(UNKNOWN, "{licensed under}"), (UNKNOWN, "{SPDX-License-Identifier}")]
    suffixes = {
        "": ".",
        "either": " of the License, or (at your option) any later version.",
    }
    return [
        *((key, load_full_text(key)) for key in TITLES),
        *PASSAGES.items(),
        *(
            (key, _GNU % (kind, qualifier, version) + suffixes[qualifier])
            for key, kind, version in _GNU_KINDS
            for qualifier in suffixes
        ),
        *notices,
    ]
