"""Default public license templates for license detection: names, notices and short texts."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text that identifies a license.

    An ``exact`` template matches if and only if all its words appear consecutively. Other templates
    allow fuzzy matches and are superseded by any template that matches the same words better.
    """

    label: str
    text: str
    exact: bool = False


NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", exact=True),
    LicenseTemplate("apache", "Apache License", exact=True),
    LicenseTemplate("gpl", "General Public License", exact=True),
)

# Official license wording, excluding the lines that name a copyright holder.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
"""
_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software. Permission is granted
to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU_NAMES = {
    "gpl": "General Public License",
    "lgpl": "Lesser General Public License",
    "agpl": "Affero General Public License",
}
# Creative Commons license variants, and the full name of each abbreviated term.
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_TERMS = {
    "by": "Attribution",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
}
# Labels that are also a prefix of an SPDX identifier.
_SPDX_IDS = (
    *_GNU_NAMES,
    "mit",
    "apache",
    "bsd-2-clause",
    "bsd-3-clause",
    "isc",
    "mpl",
    "zlib",
    "unlicense",
    "cc0",
)


def _expand_cc_terms(terms: str) -> str:
    return "-".join(_CC_TERMS[term] for term in terms.split("-"))


TEMPLATES = (
    *NAME_TEMPLATES,
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("apache", _APACHE),
    LicenseTemplate("bsd-2-clause", _BSD.format(third_clause="")),
    LicenseTemplate("bsd-3-clause", _BSD.format(third_clause=_NO_ENDORSEMENT)),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("mpl", _MPL),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("zlib", _ZLIB),
    LicenseTemplate("unlicense", _UNLICENSE),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    *(LicenseTemplate(label, f"GNU {name}") for label, name in _GNU_NAMES.items()),
    *(
        LicenseTemplate(label, _GNU.format(name=name))
        for label, name in _GNU_NAMES.items()
    ),
    *(LicenseTemplate(f"cc-{terms}", f"under CC {terms}") for terms in _CC_VARIANTS),
    *(
        LicenseTemplate(f"cc-{terms}", f"CC {terms} {n}.0")
        for terms in _CC_VARIANTS
        for n in (2, 3, 4)
    ),
    *(
        LicenseTemplate(f"cc-{terms}", f"Creative Commons {_expand_cc_terms(terms)}")
        for terms in _CC_VARIANTS
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_IDS
    ),
)
