"""Text templates for detecting common licenses."""

from dataclasses import dataclass
from pathlib import Path

TEXT = "text"
EXCERPT = "excerpt"
NOTICE = "notice"
MENTION = "mention"

# A license name counts as a declaration when preceded by one of these phrases.
DECLARATION_PREFIXES = (
    *(
        "under",
        "under a",
        "under the",
        "terms of the",
        "subject to the",
        "governed by the",
        "covered by the",
    ),
    *("licensed", "license", "licence"),
)


@dataclass(frozen=True)
class Template:
    """Reference text of a given ``kind`` for a ``license``. A ``verbatim`` template must match word for word.

    Three fields disambiguate similar licenses. A match must contain every word in ``telling``, meet the
    coverage threshold on ``opening`` (the first part of the text), and contain none of the phrases in ``unless``.
    """

    license: str
    text: str
    telling: str = ""
    opening: str = ""
    unless: tuple[str, ...] = ()
    kind: str = NOTICE
    verbatim: bool = False


# Excerpts from the published license texts and standard headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# The remainder of each license after its opening passage.
_WARRANTY_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT_TAIL = _WARRANTY_DISCLAIMER.format(parties="AUTHORS OR COPYRIGHT HOLDERS")
_BSD_TAIL = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC_TAIL = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_UNLICENSE_TAIL = f"""In jurisdictions that recognize copyright laws, the author or authors of this software dedicate
any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the
public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law.
{_WARRANTY_DISCLAIMER.format(parties="AUTHORS")} For more information, please refer to http://unlicense.org/"""

# (short name, variant keyword, version)
_GNU_LICENSES = [
    ("GPL", "", "2"),
    ("GPL", "", "3"),
    ("LGPL", "Library", "2"),
    ("LGPL", "Lesser", "2"),
    ("LGPL", "Lesser", "2.1"),
    ("LGPL", "Lesser", "3"),
    ("AGPL", "Affero", "3"),
]

# AGPL-3.0 is nearly identical to GPL-3.0, so exclude it by its publication date.
_EXCLUSION_PHRASES = {"GPL-3.0": ("19 November 2007",)}

# Creative Commons license conditions and the combinations in use.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]


def _name_template(license_id: str, name: str, kind: str = MENTION) -> Template:
    return Template(license_id, name, kind=kind, verbatim=True)


def _gnu_templates(short_name: str, variant: str, version: str) -> list[Template]:
    license_id = f"{short_name}-{float(version)}"
    name = f"GNU {variant} General Public License"
    exclusions = tuple(
        f"{other} General"
        for other in ("Library", "Lesser", "Affero")
        if other != variant
    )
    return [
        Template(
            license_id,
            _GNU.format(name=name, version=version),
            f"GNU {variant} {version}",
            unless=exclusions,
        ),
        _name_template(license_id, f"{name}, version {version}"),
        _name_template(license_id, f"{name} v{version}"),
    ]


def _cc_templates(terms: str, version: str) -> list[Template]:
    license_id = f"CC-{terms}-{version}"
    full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
    return [
        _name_template(license_id, f"CC {terms} {version}"),
        _name_template(license_id, f"Creative Commons {full_name} {version}"),
    ]


def read_license_texts(folder: Path | str) -> list[Template]:
    """Load a full-text license template from each ``<identifier>.txt`` file in ``folder``."""
    return [
        Template(
            file.stem,
            file.read_text("utf-8").strip(),
            unless=_EXCLUSION_PHRASES.get(file.stem, ()),
            kind=TEXT,
        )
        for file in sorted(Path(folder).glob("*.txt"))
    ]


# Short licenses share disclaimer text, so they are identified by their opening passage.
_SHORT_LICENSES = [
    Template(license_id, f"{opening} {tail}", required_words, opening, kind=TEXT)
    for license_id, opening, tail, required_words in [
        ("MIT", _MIT, _MIT_TAIL, ""),
        ("BSD-2-Clause", _BSD, _BSD_TAIL, ""),
        ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", _BSD_TAIL, "endorse"),
        ("ISC", _ISC, _ISC_TAIL, ""),
        ("Unlicense", _UNLICENSE, _UNLICENSE_TAIL, ""),
    ]
]

_PUBLIC_LICENSES = [
    *_SHORT_LICENSES,
    *read_license_texts(Path(__file__).with_name("license_texts")),
    _name_template("MIT", "under the MIT License", NOTICE),
    _name_template("MIT", "terms of the MIT License", NOTICE),
    _name_template("MIT", "the MIT License"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    _name_template("Apache-2.0", "Apache License, Version 2.0"),
    _name_template("Apache-2.0", "Apache License 2.0"),
    *(
        _name_template(f"BSD-{clauses}-Clause", f"BSD {clauses}-Clause License")
        for clauses in (2, 3)
    ),
    Template("MPL-2.0", _MPL, "Mozilla 2"),
    _name_template("MPL-2.0", "Mozilla Public License, Version 2.0"),
    _name_template("CC0-1.0", "CC0 1.0 Universal"),
    *(template for gnu in _GNU_LICENSES for template in _gnu_templates(*gnu)),
    *(
        template
        for terms in _CC_LICENSES
        for version in ("3.0", "4.0")
        for template in _cc_templates(terms, version)
    ),
]

# License ids are SPDX identifiers.
_IDENTIFIERS = sorted({template.license for template in _PUBLIC_LICENSES})
TEMPLATES = (
    *_PUBLIC_LICENSES,
    *(
        _name_template(spdx_id, f"SPDX-License-Identifier: {spdx_id}", NOTICE)
        for spdx_id in _IDENTIFIERS
    ),
    _name_template("LicenseRef-All-Rights-Reserved", "All rights reserved", NOTICE),
)
