"""Templates for common licenses: published license texts and notices that reference them."""

from dataclasses import dataclass
from itertools import permutations
from pathlib import Path

MAX_TEMPLATE_BYTES = 16 << 20


@dataclass(frozen=True)
class Template:
    """Text that identifies a `license`. A match must include all `required` words, in order."""

    license: str
    text: str
    required: str = ""


def read_templates(folder: str) -> list[Template]:
    """Read a template from each `<license>.txt` in a local folder, such as the SPDX license list."""
    paths = sorted(Path(folder).glob("*.txt"))
    if not paths:
        raise FileNotFoundError(f"{folder} holds no license texts")
    if sum(path.stat().st_size for path in paths) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the texts in {folder} are too large to send to every task")
    return [Template(path.stem, path.read_text("utf-8", "replace")) for path in paths]


# Published license texts and standard file headers, without their copyright lines.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
EARLIER_MOZILLA_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License.
"""
UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# License names by SPDX identifier, and the components used to build the GNU and CC names.
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", "1"),
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Library General Public License", "2"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
]
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "Apache-2.0": ["Apache 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License 1.0"],
    **{f"MPL-{v}": [f"Mozilla Public License {v}"] for v in ("1.1", "2.0")},
    **{f"EPL-{v}": [f"Eclipse Public License {v}"] for v in ("1.0", "2.0")},
    **{f"GFDL-{v}": [f"GNU Free Documentation License {v}"] for v in ("1.2", "1.3")},
    **{
        f"{abbr}-{float(v)}": [f"{name} {v}", f"{abbr}v{v}"]
        for abbr, name, v in _GNU_LICENSES
    },
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"Creative Commons {' '.join(map(_CC_ELEMENTS.get, terms.split('-')))} {version}",
        ]
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
    },
}
# Headings of full license texts that do not include a standard file header.
_HEADINGS = {
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "CC0-1.0": "CC0 1.0 Universal",
}
# Common dual-license pairs.
_DUAL_LICENSES = [
    ("Apache-2.0", "MIT"),
    ("MIT", "Unlicense"),
    *(("GPL-2.0", other) for other in ("MIT", "BSD-2-Clause", "BSD-3-Clause")),
]

TEMPLATES = (
    Template("MIT", MIT),
    Template("ISC", ISC),
    Template("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    Template(
        "BSD-3-Clause", BSD_CONDITIONS + BSD_NO_ENDORSEMENT + BSD_DISCLAIMER, "endorse"
    ),
    Template("Apache-2.0", APACHE_HEADER, "Apache"),
    Template("MPL-2.0", MOZILLA_HEADER, "Mozilla"),
    Template("MPL-1.1", EARLIER_MOZILLA_HEADER, "Mozilla 1.1"),
    Template("Unlicense", UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        Template(
            f"{abbr}-{float(v)}", GNU_HEADER.format(name=name, version=v), f"{name} {v}"
        )
        for abbr, name, v in _GNU_LICENSES
    ),
    *(
        Template(spdx, f"{prefix} {name}", f"under {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in ("under", "under the terms of the")
    ),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}", f"SPDX {spdx}")
        for spdx in _LICENSE_NAMES
    ),
    *(Template(spdx, heading, heading) for spdx, heading in _HEADINGS.items()),
    *(
        Template(
            " OR ".join(pair),
            f"SPDX-License-Identifier: {a} OR {b}",
            f"SPDX {a} OR {b}",
        )
        for pair in _DUAL_LICENSES
        for a, b in permutations(pair)
    ),
)
