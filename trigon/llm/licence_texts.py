"""Sentences of well-known software and content licences, and the order in which they occur.

Covered by their own texts or notices: MIT, ISC, BSD (2, 3 and 4 clauses), Apache 2.0, GPL 2 and 3,
LGPL 2, 2.1 and 3, AGPL 3, MPL 2.0, EPL 1.0 and 2.0, CC0, zlib, BSL 1.0 and the Unlicense. These, and the
Creative Commons licences 3.0 and 4.0, are also known by statements such as "Licensed under the
MIT License" and by SPDX lines, also those that combine several. Other licences are not found,
and neither is the full text of a GNU licence without the notice at its end.
"""

from __future__ import annotations

from collections.abc import Iterable

_STATED = ("Licensed under", "Released under", "Distributed under", "This work is licensed under",
           "This project is licensed under", "This software is licensed under")
_LATER = (" or later", ", or later", " or any later version", " or (at your option) any later version",
          ", or (at your option) any later version")
_GNU = {
    "GPL-2.0": ("2", "GNU General Public License", "GNU GPL", "GPL"),
    "GPL-3.0": ("3", "GNU General Public License", "GNU GPL", "GPL"),
    "LGPL-2.0": ("2", "GNU Library General Public License"),
    "LGPL-2.1": ("2.1", "GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "LGPL-3.0": ("3", "GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "AGPL-3.0": ("3", "GNU Affero General Public License", "GNU AGPL", "AGPL"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _versions(names: Iterable[str], *versions: str) -> list[str]:
    """Each name with each version, in the usual spellings."""
    return [f"{name}{mark}{v}" for name in names for v in versions for mark in (" ", " v", "v", ", v", " version ", ", version ")]


def _gnu_notices(name: str, version: str) -> list[str]:
    """The notice that a GNU licence asks for, up to the version, in its usual wordings."""
    terms = [f"you can redistribute it and/or modify it under the terms {of} the {name}" for of in ("of", "and conditions of")]
    fsf = "as published by the Free Software Foundation"
    return [f"{t}{rest}" for t in terms for rest in (
        f" {fsf}, either version {version} of the License", f" {fsf}, version {version} of the License",
        f" {fsf}, version {version}", f" version {version} {fsf}", f", version {version}, {fsf}", f" version {version}",
        f", version {version}")]


def _names() -> dict[str, list[str]]:
    """What each licence is called in statements."""
    names = {
        "MIT": ["MIT License", "MIT"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
        "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
        "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
        "Apache-2.0": _versions(["Apache License", "Apache"], "2.0") + ["Apache 2.0 License", "Apache-2.0 License"],
        "MPL-2.0": _versions(["Mozilla Public License", "MPL"], "2.0"),
        "EPL-1.0": _versions(["Eclipse Public License", "EPL"], "1.0"),
        "EPL-2.0": _versions(["Eclipse Public License", "EPL"], "2.0"),
        "BSL-1.0": _versions(["Boost Software License"], "1.0"),
        "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal"],
    }
    for short, long in _CREATIVE_COMMONS.items():
        for version, area in (("3.0", "Unported"), ("4.0", "International")):
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {long} {version} License",
                                              f"Creative Commons {long} {version} {area} License",
                                              f"Creative Commons {long} {version} {area}"]
    for licence, (version, *called) in _GNU.items():
        plain = _versions(called, *{version, version if "." in version else f"{version}.0"})
        names[f"{licence}-only"] = plain
        names[f"{licence}-or-later"] = [name + later for name in plain for later in _LATER]
    return names


def _statements(licence: str, names: Iterable[str]) -> tuple[str, ...]:
    """Sentences that put something under a licence by its name."""
    old = [licence.removesuffix("-only")] if licence.endswith("-only") else []
    old += [licence.removesuffix("-or-later") + "+"] if licence.endswith("-or-later") else []
    return (*(f"{stated} {article}{name}" for name in names for stated in _STATED for article in ("", "the ", "a ")),
            *(f"SPDX-License-Identifier: {x}" for x in [licence, *old]))


#: Sentence identifiers and texts, or several wordings of a text. Letter case, punctuation and line
#: breaks don't matter, and ``<...>`` stands for other words, such as a name.
SENTENCES = {
    "mit-name": "MIT License",
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software"
    ),
    "mit-warranty": (
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-advertising": (
        "All advertising materials mentioning features or use of this software must display the following acknowledgement"
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
        "Neither the name <of somebody> may be used to endorse or promote products derived from this software without",
        "The name <of somebody> may not be used to endorse or promote products derived from this software without",
    ),
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-the-licence": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-foundation": "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\")",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-copy-at": "You may obtain a copy of the License at",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-redistribute": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version"
    ),
    "gpl-warranty": (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"
    ),
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "cc-by-nc-licensed": "Licensed under CC BY-NC 4.0",
    "cc-by-licensed": "Licensed under CC BY 4.0",
    "cc-by-sa-licensed": "Licensed under CC BY-SA 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions"
    ),
    "boost-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license"
        " (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"
    ),
    "cc0-waiver": (
        "To the extent possible under law, <somebody> waived all copyright and related or neighboring rights to",
        "To the extent possible under law, <somebody> dedicated all copyright and related and neighboring rights to",
    ),
    **{f"epl{v[0]}-terms": tuple(
        f"This program and the accompanying materials are made available under <the terms of the> {name}"
        for name in [*_versions(["Eclipse Public License"], v), f"Eclipse Public License v. {v}"]) for v in ("1.0", "2.0")},
    **{f"{licence}-notice": tuple(_gnu_notices(name, version)[1:]) for licence, (version, name, *_) in _GNU.items()},
    **{f"{licence}-later-notice": tuple(
        notice + later for notice in _gnu_notices(name, version) for later in _LATER)
       for licence, (version, name, *_) in _GNU.items()},
    **{f"{licence}-stated": _statements(licence, names) for licence, names in _names().items()},
}

#: Rules: the licence, and sentences that follow one another where it applies.
RULES = [
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "mit-warranty"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("Apache-2.0", ["apache-foundation"]),
    ("Apache-2.0", ["apache-the-licence"]),
    ("Apache-2.0", ["apache-the-licence", "apache-compliance", "apache-copy"]),
    ("Apache-2.0", ["apache-the-licence", "apache-compliance", "apache-copy-at"]),
    ("GPL-3.0-only", ["gpl3-work"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("Unlicense", ["unlicense-free"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-licensed"]),
    ("CC-BY-4.0", ["cc-by-licensed"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-licensed"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("EPL-1.0", ["epl1-terms"]),
    ("EPL-2.0", ["epl2-terms"]),
    *((f"{licence}-only", [f"{licence}-notice"]) for licence in _GNU),
    *((f"{licence}-or-later", [f"{licence}-later-notice"]) for licence in _GNU),
    *((licence, [f"{licence}-stated"]) for licence in _names()),
]
