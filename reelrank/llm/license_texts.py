"""Reference texts and notices for common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Maps words that are equivalent in license texts to their canonical form.
CANONICAL_SPELLINGS = {
    "a": "the",
    "acknowledgement": "acknowledgment",
    "an": "the",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
}

# Phrases that precede the license name in a one-line notice.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This code is",
    "This software is",
    "This project is",
    "Content is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "published", "available")
_NOTICE_CONNECTORS = ("under", "under the", "under the terms of the")

# Creative Commons license terms.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Full names and versions of the GNU licenses.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}

# Aliases for the remaining licenses.
_LICENSE_NAMES = {
    "0BSD": ("BSD Zero Clause License",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("Simplified BSD License",),
    "BSD-3-Clause": ("New BSD License", "Modified BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": (),
    "MIT": ("MIT License (MIT)",),
    "MPL-2.0": (
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (),
    "Zlib": (),
}

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_GNU_HEADER = """
This {kind} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_APACHE_OPENING = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""

# Full texts of the short licenses and standard headers of the long ones.
_LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": f"""{_APACHE_OPENING}http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "Unlicense": """
This is free and unencumbered software released into the public domain.
""",
    "Zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
""",
}

# Precomputed ``license_digests`` output for the official texts of the long licenses. A second entry covers the text
# up to "END OF TERMS AND CONDITIONS", without the appendix on how to apply the license.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "4b9f83358ab3b58fd6258d15c3b94f4c27b7126b29cd3574f4f62375747bc1be"),
    ("Apache-2.0", "4441f3e26cc29726c34e038fa216dfc4e22f5a0751ed5552bd805fe9020aee6d"),
    ("CC0-1.0", "8c6a36fbe3107015c93a51547519f2df265a02c1110aff4824699a00e09ac9c3"),
    ("GFDL-1.2", "d07530cd44fdd1685fd881eb09e1ecd662a17a6e7f1fb9fc63c1095f7b81b41b"),
    ("GFDL-1.3", "2c658c88706c605092fc4d81bb296fc790a2435735fbcdf04428485288b60da5"),
    ("GPL-1.0", "ce35ee40600db55155e42545dfc6c203612ed6c3dfe99e9561f93f29bc2c6964"),
    ("GPL-1.0", "9171c355428fa221e659858d623da34cb31111f59d4e612c0d46681944d6e955"),
    ("GPL-2.0", "ba10c6499da42595bef5b73547466bb65df1400ad34f9649cd74a3b97d6dc8bd"),
    ("GPL-2.0", "651dc0ccb3c01bbe3a8a61a8d7ab723cbf224f23bd6ac43e98c95dc7484a8a4d"),
    ("GPL-3.0", "262f8b086058e1733dca5e9af3faa938bacb37060d41bfb4bf11beff722f8aa6"),
    ("GPL-3.0", "9941239a6428250b9319cec8c814ea15074964cb9738fdf00f54d12313479f97"),
    ("LGPL-2.0", "caae53c89fc038cb49b8355385e77b5f928427fd69651e904d73f310a2308ada"),
    ("LGPL-2.0", "c8136b248fa3bbc2469ffe3f3d40f715c51c2ce91e4913cca389c8d87fe47e3b"),
    ("LGPL-2.1", "42b2f61e1bf7c02c5c70950273ddaa4a8b9713855b31b901ea6fb36dabad02b7"),
    ("LGPL-2.1", "929957b72f89fe2a450dc6902c76555d419378bf9d505b2afe3e9b6a4f82ba7e"),
    ("LGPL-3.0", "5c6d1e68834bebbbf48b1a1bf16181186a3c4a8537a370b922ad17ded78d274b"),
    ("MPL-1.1", "afc1ba9c0f0c6aea9b7a1e2b93324976334b0e53d7dc32e0bfc0ca95294b6133"),
    ("MPL-2.0", "f8d68534ebe35b45618329094c4fd2d00e4de7e7463d213becf500c8b88282ab"),
)


def _build_license_aliases() -> dict[str, list[str]]:
    """Map each SPDX identifier to all of its aliases, including the identifier itself."""
    aliases = dict(_LICENSE_NAMES)
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            name_parts = product(
                (name, short_name, f"GNU {short_name}"),
                ("version", "v"),
                (version, float(version)),
            )
            aliases[f"{short_name}-{float(version)}"] = [
                " ".join(map(str, words)) for words in name_parts
            ]
    for variant, version in product(_CC_VARIANTS, ("3.0", "4.0")):
        name = f"Creative Commons {'-'.join(map(_CC_TERMS.get, variant.split('-')))} {version}"
        scope = "International" if version == "4.0" else "Unported"
        aliases[f"CC-{variant}-{version}"] = [
            name,
            f"{name} License",
            f"{name} {scope}",
            f"{name} {scope} License",
        ]
    return {spdx: [spdx, f"{spdx} License", *names] for spdx, names in aliases.items()}


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for each license's text under every title, and for its one-line notices."""
    yield ALL_RIGHTS_RESERVED_ID, "All rights reserved."
    yield "Apache-2.0", _APACHE_OPENING
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for kind, version in product(("program", "library"), versions):
            yield f"{short_name}-{float(version)}", _GNU_HEADER.format(
                kind=kind, name=name, version=version
            )
    for spdx, aliases in _build_license_aliases().items():
        for suffix in ("", "-only", "-or-later") if "GPL" in spdx else ("",):
            yield spdx, f"SPDX-License-Identifier: {spdx}{suffix}"
        for words in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_CONNECTORS, aliases
        ):
            yield spdx, " ".join(words)
        if spdx in _LICENSE_TEXTS:
            for title in ("", *aliases, *(f"The {name}" for name in aliases)):
                yield spdx, title + _LICENSE_TEXTS[spdx]
