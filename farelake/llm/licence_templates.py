"""Built-in licence templates: full texts of short licences, standard file headers, and one-line notices.

Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text used to detect a licence. A licence can have multiple templates."""

    licence: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence texts and standard headers, without the copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_LICENCES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
CREATIVE_COMMONS_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
# Phrases that precede the licence name in a one-line notice.
NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
    "This software is released under",
    "Content is available under",
)


def _licence_aliases() -> list[tuple[str, str]]:
    aliases = [
        ("MIT", "the MIT License"),
        ("ISC", "the ISC License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"),
        ("Zlib", "the zlib License"),
        ("Unlicense", "the Unlicense"),
        ("Apache-2.0", "the Apache License, Version 2.0"),
        ("Apache-2.0", "the Apache 2.0 License"),
        ("MPL-2.0", "the Mozilla Public License 2.0"),
        ("CC0-1.0", "CC0 1.0"),
    ]
    for licence, (name, version) in GNU_LICENCES.items():
        aliases += [
            (licence, f"the {name}, version {version}"),
            (licence, f"the {licence} License"),
        ]
    for code in CREATIVE_COMMONS_CODES:
        terms = "-".join(CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        variants = (
            f"CC {code} 4.0",
            f"a Creative Commons {terms} 4.0 International License",
        )
        aliases += [(f"CC-{code}-4.0", variant) for variant in variants]
    return aliases


def built_in_templates() -> list[Template]:
    """Return all built-in templates. To detect the full texts of long licences, add them as extra templates."""
    aliases = _licence_aliases()
    headers = {
        code: GNU_HEADER.format(name=name, version=version)
        for code, (name, version) in GNU_LICENCES.items()
    }
    return [
        Template("MIT", MIT),
        Template("ISC", ISC.format(condition=ISC_CONDITION)),
        Template("0BSD", ISC.format(condition="")),
        Template("BSD-2-Clause", BSD.format(third_clause="")),
        Template("BSD-3-Clause", BSD.format(third_clause=BSD_THIRD_CLAUSE)),
        Template("Zlib", ZLIB),
        Template("Apache-2.0", APACHE_HEADER),
        Template("MPL-2.0", MOZILLA_HEADER),
        Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
        *(Template(licence, header) for licence, header in headers.items()),
        *(
            Template(licence, f"{prefix} {alias}.")
            for licence, alias in aliases
            for prefix in NOTICE_OPENINGS
        ),
        *(
            Template(licence, f"SPDX-License-Identifier: {licence}")
            for licence in dict(aliases)
        ),
    ]
