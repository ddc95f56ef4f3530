"""License notice templates and their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. A match is rejected if any word in ``unless`` appears shortly after it."""

    license: str
    text: str
    unless: tuple[str, ...] = ()


# Standard notices and license texts, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# GNU license names and versions, and Creative Commons license elements.
_GNU_FAMILY = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line notices, after "licensed under", "released under", etc.
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("ISC", "the ISC License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version) in _GNU_FAMILY.items()
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS.items()
    ),
]


def _text_before(notice: str, marker: str) -> str:
    return notice[: notice.index(marker)].rstrip()


# Long notices are often truncated after the grant. The BSD-2-Clause grant is also a prefix of longer BSD licenses.
_GNU_GRANT = _text_before(_GNU, "This program is distributed")
_BSD_GRANT = _text_before(_BSD, "THIS SOFTWARE")
_GRANT_TEMPLATES = (
    LicenseTemplate("MIT", _text_before(_MIT, "The above copyright")),
    LicenseTemplate("MIT", _text_before(_MIT, "THE SOFTWARE")),
    LicenseTemplate("Apache-2.0", _text_before(_APACHE, "Unless")),
    LicenseTemplate(
        "BSD-2-Clause",
        _BSD_GRANT.format(third_clause=""),
        unless=("endorse", "advertising"),
    ),
    LicenseTemplate("BSD-3-Clause", _BSD_GRANT.format(third_clause=_BSD_THIRD_CLAUSE)),
    LicenseTemplate("ISC", _text_before(_ISC, "THE SOFTWARE")),
    LicenseTemplate("MPL-2.0", _text_before(_MPL, "If a copy")),
    LicenseTemplate("Unlicense", _text_before(_UNLICENSE, "Anyone")),
    *(
        LicenseTemplate(spdx, _GNU_GRANT.format(name=name, version=version))
        for spdx, (name, version) in _GNU_FAMILY.items()
    ),
)

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("BSD-2-Clause", _BSD.format(third_clause="")),
    LicenseTemplate("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("MPL-2.0", _MPL),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("LicenseRef-AllRightsReserved", "All rights reserved"),
    *(
        LicenseTemplate(spdx, _GNU.format(name=name, version=version))
        for spdx, (name, version) in _GNU_FAMILY.items()
    ),
    *_GRANT_TEMPLATES,
    *(LicenseTemplate(spdx, f"under {name}") for spdx, name in _LICENSE_NAMES),
    *(
        LicenseTemplate(spdx, f"under the terms of {name}")
        for spdx, name in _LICENSE_NAMES
        if name.startswith("the ")
    ),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_LICENSE_NAMES)
    ),
)

# Lowercase substrings that flag a sentence as a candidate for license matching.
CUES = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "warrant",
    "distribut",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "damage",
)

# Words that distinguish licenses or negate a statement. A match is rejected if any of them differs.
DECISIVE_WORDS = frozenset(
    """mit apache bsd isc mozilla gnu lesser affero nc nd sa noncommercial noderivatives sharealike
    not no never without""".split()
)
