"""Licence notices that the licence scan looks for, by SPDX identifier.

A notice without an identifier of its own has one that starts with ``LicenseRef-``.
"""

_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted"
_BSD_ENDORSEMENT = (
    "be used to endorse or promote products derived from this software without specific prior written permission"
)
_GPL_WORK = "This work is licensed under the GNU General Public License, version 3."
_GPL_PROGRAM = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"
)

TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED"),
    ("BSD-2-Clause", _BSD_OPENING),
    ("BSD-2-Clause", "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"),
    ("BSD-3-Clause", _BSD_ENDORSEMENT),
    ("BSD-3-Clause", "other materials provided with the distribution. 3. Neither the name of"),
    (
        "BSD-4-Clause",
        "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("GPL-3.0", _GPL_WORK),
    ("GPL-3.0", _GPL_PROGRAM),
    (
        "ISC",
        "with or without fee is hereby granted, provided that the above copyright notice "
        "and this permission notice appear in all copies",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Zlib",
        "without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software",
    ),
]

_OTHER_GNU = ["AGPL-3.0", "GPL-2.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0"]

#: Templates that the notices of other licences hold too, or all but a word. They count only
#: where none of these licences is found.
UNLESS = {
    _BSD_OPENING: ["BSD-3-Clause", "BSD-4-Clause"],
    _BSD_ENDORSEMENT: ["BSD-4-Clause"],
    _GPL_WORK: _OTHER_GNU,
    _GPL_PROGRAM: _OTHER_GNU,
}

#: Where a short notice names its licence: after certain words, in the heading of a licence
#: text, in "is MIT licensed", and where "CC BY" stands.
BEFORE_NAME = (
    " (?:under|terms of|terms and conditions of|governed by|subject to|license identifier|licen[sc]e|"
    "creativecommons org licenses|creativecommons org publicdomain|is(?= (?:[^ ]+ ){1,4}licen[sc]ed ))"
    "|^(?=(?: [^ ]+){1,5} licen[sc]e | (?:cc0|attribution|creative commons) )"
    "|(?= gnu (?:[a-z]+ )?general public license version [0-9 ]+(?:february|june|november) )"
    "|(?= cc by )"
)
_LICENSE = "(?: public)?(?: licen[sc]e)?"


def _short(name: str) -> str:
    """A name that also means other things: alone it counts only in first place or after a version."""
    return f"{name} licen[sc]e|(?<=\\| |\\d or |\\d and ){name}(?! 0)"


def _version(number: str) -> str:
    return f"(?: ?v(?:ersion|er)? ?| ){number}"


#: The GNU licences name each other in these places.
_NOT_ITS_OWN = "(?! into a single combined work| supplemented)"


def _gnu(kind: str, short: str, number: str) -> str:
    name = f"(?:gnu )?(?:{kind} public licen[sc]e(?: gnu)?(?: {short})?|{short})(?: licen[sc]e)?"
    publisher = "(?: as published by the free software foundation(?: inc)?)?(?: either)?"
    return f"{name}{publisher}{_version(number)}|version {number}(?: 0)?(?: or later)? of the (?:gnu )?{kind} public licen[sc]e{_NOT_ITS_OWN}"


def _creative_commons() -> dict[str, str]:
    nc, sa, nd = " (?:nc|non ?commercial)", " (?:sa|share ?alike)", " (?:nd|no ?deriv(?:ative)?s?(?: works)?)"
    kinds = {"BY": "", "BY-SA": sa, "BY-NC": nc, "BY-ND": nd, "BY-NC-SA": nc + sa, "BY-NC-ND": nc + nd}
    start, end = "(?:creative commons )?(?:cc )?(?:attribution|by)", "(?: international| public| licen[sc]e)*"
    return {
        f"CC-{kind}-{number}": start + words + end + _version(number.replace(".", " "))
        for kind, words in kinds.items()
        for number in ["1.0", "2.0", "2.5", "3.0", "4.0"]
    }


#: How short notices name each licence: patterns over lower-case words with single spaces.
#: A licence with several versions is found only where the version is named.
NAMES = {
    "0BSD": "0bsd|(?:bsd )?(?:zero|0) clause bsd|bsd (?:zero|0) clause",
    "AGPL-3.0": _gnu("affero general", "(?:agpl|affero gpl)", "3"),
    "Apache-1.1": f"apache(?: software)?{_LICENSE}{_version('1 1')}",
    "Apache-2.0": f"apache(?: software)?{_LICENSE}{_version('2')}",
    "Artistic-2.0": f"artistic{_LICENSE}{_version('2')}",
    "BSD-2-Clause": "bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd licen[sc]e",
    "BSD-3-Clause": "bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd",
    "BSD-4-Clause": "bsd 4 clause|(?:4|four) clause bsd|original bsd",
    "BSL-1.0": "boost software licen[sc]e|bsl 1 0",
    "CC0-1.0": "(?:creative commons )?(?:cc0|cc zero|cc 0)|creative commons zero|zero 1 0",
    "CDDL-1.0": f"(?:common development and distribution licen[sc]e(?: cddl)?|cddl){_version('1 0')}",
    "EPL-1.0": f"(?:eclipse public licen[sc]e|epl){_version('1')}",
    "EPL-2.0": f"(?:eclipse public licen[sc]e|epl){_version('2')}",
    "EUPL-1.2": f"(?:european union public licen[sc]e(?: eupl)?|eupl){_version('1 2')}",
    "GFDL-1.2": f"(?:gnu free documentation licen[sc]e|(?:gnu )?g?fdl){_version('1 2')}",
    "GFDL-1.3": f"(?:gnu free documentation licen[sc]e|(?:gnu )?g?fdl){_version('1 3')}",
    "GPL-2.0": _gnu("general", "gpl", "2"),
    "GPL-3.0": _gnu("general", "gpl", "3"),
    "ISC": _short("isc"),
    "LGPL-2.0": _gnu("(?:lesser|library) general", "(?:lgpl|lesser gpl)", "2(?! 1)"),
    "LGPL-2.1": _gnu("(?:lesser|library) general", "(?:lgpl|lesser gpl)", "2 1"),
    "LGPL-3.0": _gnu("(?:lesser|library) general", "(?:lgpl|lesser gpl)", "3"),
    "LicenseRef-BSD": "bsd(?: style)? licen[sc]e",
    "MIT": _short("mit") + "|mit x11|expat licen[sc]e",
    "MPL-1.1": f"(?:mozilla public licen[sc]e|mpl){_version('1 1')}",
    "MPL-2.0": f"(?:mozilla public licen[sc]e|mpl){_version('2')}",
    "ODbL-1.0": "(?:open data commons )?open database licen[sc]e|odbl",
    "OFL-1.1": f"(?:sil )?(?:open font licen[sc]e|ofl){_version('1 1')}",
    "Unlicense": "unlicense",
    "Zlib": "zlib(?: libpng)?",
} | _creative_commons()
