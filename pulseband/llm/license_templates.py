"""Templates for common licenses by SPDX identifier: short full texts, standard file headers and one-line notices.

Long licenses are identified by their heading. Phrases in [[double brackets]] are required for a match.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""

_MIT_CONDITIONS = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the [[{name}]] as published
by the Free Software Foundation, either [[version {version} of]] the License, or (at your option) any later version.
"""

# Full name and publication date of each GNU license, as given in its heading.
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "19 November 2007"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]


def _build_license_templates(
    license_id: str, titles: list[str], *texts: str
) -> list[tuple[str, str]]:
    notices = [f"{prefix} {title}" for prefix in _NOTICE_PREFIXES for title in titles]
    return [
        (license_id, text)
        for text in (*texts, *notices, f"SPDX-License-[[Identifier: {license_id}]]")
    ]


def common_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as (license id, template text) pairs."""
    bsd_3_clause_text = _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER
    apache = "[[Apache License]], Version [[2.0]]"
    mozilla = "[[Mozilla Public License]]"
    templates = [
        *_build_license_templates(
            "MIT", ["the [[MIT License]]"], _MIT_GRANT, _MIT_GRANT + _MIT_CONDITIONS
        ),
        *_build_license_templates(
            "BSD-2-Clause",
            ["the [[BSD 2-Clause]] License"],
            _BSD_CONDITIONS + _BSD_DISCLAIMER,
        ),
        *_build_license_templates(
            "BSD-3-Clause", ["the [[BSD 3-Clause]] License"], bsd_3_clause_text
        ),
        *_build_license_templates(
            "ISC", ["the [[ISC License]]"], _ISC_GRANT, _ISC_GRANT + _ISC_DISCLAIMER
        ),
        *_build_license_templates(
            "Apache-2.0", [f"the {apache}"], _APACHE_HEADER, f"{apache}, January 2004"
        ),
        *_build_license_templates(
            "MPL-2.0",
            [f"the {mozilla} [[2.0]]"],
            _MOZILLA_HEADER,
            f"{mozilla} Version [[2.0]]",
        ),
        *_build_license_templates(
            "CC0-1.0",
            ["[[CC0 1.0]]"],
            "Creative Commons Legal Code\n[[CC0 1.0]] Universal",
        ),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    for license_id, (name, publication_date) in _GNU_LICENSES.items():
        version = license_id.partition("-")[2].removesuffix(".0")
        title = f"[[{name}]], [[version {version}]]"
        header = _GNU_HEADER.format(name=name, version=version)
        templates += _build_license_templates(
            license_id, [f"the {title}"], header, f"{title}, [[{publication_date}]]"
        )
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        titles = [
            f"[[CC {code} 4.0]]",
            f"a [[Creative Commons {terms} 4.0]] International License",
        ]
        templates += _build_license_templates(f"CC-{code}-4.0", titles)
    return templates
