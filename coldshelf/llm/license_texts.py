"""Built-in license definitions: short license texts, digests of long licenses, and generated one-line notices."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
"""License categories, ordered from least to most restrictive."""

NO_LICENSE = "all-rights-reserved"

# Fingerprints of the full standard texts of long licenses, as (prefix, length, SHA-256) of the canonical form.
# The first entry excludes copyright lines. Texts that contain any have a second entry that includes them.
LONG_LICENSES = {
    ("Apache-2.0", "permissive"): [
        (
            "apachelicensever",
            8286,
            "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
        ),
        (
            "apachelicensever",
            8320,
            "94682a8b2cc23ae3196ba3470083d5c6c2cc56d0d320c2bd256c5c7de2182566",
        ),
    ],
    ("CC0-1.0", "public_domain"): [
        (
            "creativecommonsl",
            5610,
            "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188",
        ),
    ],
    ("GFDL-1.2", "copyleft"): [
        (
            "gnufreedocumenta",
            16269,
            "091d3d8b9fecc67ae1858f4c2d21c09ef1757c90b3919f795c6e8ff6e83f8019",
        ),
        (
            "gnufreedocumenta",
            16338,
            "54ce4755fe9ad7adffb6f696283f15c64101950ab326e91679d1ff1e921304ef",
        ),
    ],
    ("GFDL-1.3", "copyleft"): [
        (
            "gnufreedocumenta",
            18287,
            "02c039ff6013ec01dc618dc26d1a2106e605e7a23bdcda805cc1b3543d57ba83",
        ),
        (
            "gnufreedocumenta",
            18364,
            "0202951e87d81a237a1fcb56d9ef0cf2bf5aff46ad0ae4aeb5b1abb72c00af5f",
        ),
    ],
    ("GPL-1.0", "copyleft"): [
        (
            "gnugeneralpublic",
            9699,
            "652eeefe4542a613bbc824b2d3125883eeb0dba3f1a7500aaf53e3f42c7a7609",
        ),
        (
            "gnugeneralpublic",
            9764,
            "bb6582fc5547e0009d3a4cd3cceede38a1df89b11a8da64ed955471e4bebac14",
        ),
    ],
    ("GPL-2.0", "copyleft"): [
        (
            "gnugeneralpublic",
            14143,
            "a74f1eeb28b124d61f4b41d1dfdae0bbf57f0626948953dde2fcf7105aed65f5",
        ),
        (
            "gnugeneralpublic",
            14212,
            "6f0cbd3f83f56816e6b130b99bc9170e127d0d298744f93d0cc1ac3624ab9cc9",
        ),
    ],
    ("GPL-3.0", "copyleft"): [
        (
            "gnugeneralpublic",
            27723,
            "f1c58b3b6ae9cddab1a787a6f5d9a6d65b0f1b47d5d7e0bef0ec522397af3f00",
        ),
        (
            "gnugeneralpublic",
            27798,
            "3c82c38a18506adb63a51c730d3f3965e5f7cc41d76aa226afb3587ff1f087d4",
        ),
    ],
    ("LGPL-2.0", "weak_copyleft"): [
        (
            "gnulibrarygenera",
            19931,
            "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6",
        ),
        (
            "gnulibrarygenera",
            19996,
            "4a8b5a0f05993d1a29bd816a081ca471b6541b19adf50d19e0a19de3cd747059",
        ),
    ],
    ("LGPL-2.1", "weak_copyleft"): [
        (
            "gnulessergeneral",
            20817,
            "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f",
        ),
        (
            "gnulessergeneral",
            20886,
            "0f61ca844ecbd9ccd37b43ffcab6bbeb6801465bb2711373a9f6e319aef8d95e",
        ),
    ],
    ("LGPL-3.0", "weak_copyleft"): [
        (
            "gnulessergeneral",
            5874,
            "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
        ),
        (
            "gnulessergeneral",
            5923,
            "492b82ddc82a49b3cbdd582f892fb219b5f5cf9860b5b438db730e41b7b54695",
        ),
    ],
    ("MPL-1.1", "weak_copyleft"): [
        (
            "mozillapubliclic",
            18679,
            "94ff42a0ae3e7e9c907d3cfdddf16d991c10dc22cc8214498902fd03bdc34847",
        ),
    ],
    ("MPL-2.0", "weak_copyleft"): [
        (
            "mozillapubliclic",
            11916,
            "b203b68ce18fc8813145291e137d23b974d9d04de13b0366be0bb4431a2d1cb1",
        ),
    ],
}

# Standard texts of short licenses and license headers, as published by their stewards.
MIT = """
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
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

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
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
_APACHE_HEADER = f"""{_APACHE_GRANT}
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

# A notice consists of a prefix followed by a license name.
_NOTICE_SUBJECTS = (
    "",
    "This work is ",
    "This file is ",
    "This project is ",
    "This software is ",
    "Text is ",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "a ", "the ", "the terms of the ")

_GNU_TITLES = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = (
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {"BY": "permissive", "BY-SA": "copyleft"} | dict.fromkeys(
    ("BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), "restricted"
)


def _iter_license_definitions() -> Iterator[tuple[str, str, list[str], list[str]]]:
    """Yield the SPDX identifier, category, names and texts of each license."""
    yield "MIT", "permissive", ["MIT License", "MIT License (MIT)"], [MIT]
    yield "ISC", "permissive", ["ISC License"], [_ISC.format(condition=_ISC_CONDITION)]
    yield "0BSD", "permissive", ["BSD Zero Clause License"], [_ISC.format(condition="")]
    yield "BSD-2-Clause", "permissive", ["BSD 2-Clause License"], [
        _BSD.format(third_clause="")
    ]
    yield "BSD-3-Clause", "permissive", ["BSD 3-Clause License"], [
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE)
    ]
    apache_names = ["Apache License, Version 2.0", "Apache License 2.0"]
    yield "Apache-2.0", "permissive", apache_names, [_APACHE_HEADER, _APACHE_GRANT]
    yield "MPL-2.0", "weak_copyleft", ["Mozilla Public License 2.0"], [_MPL_HEADER]
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"], []
    yield "Unlicense", "public_domain", [], []
    for family, version in _GNU_VERSIONS:
        title, short_version = (
            f"GNU {_GNU_TITLES[family]} Public License",
            version.removesuffix(".0"),
        )
        names = [
            f"{title}, version {short_version}",
            f"{title} v{version}",
            f"{family}v{short_version}",
            f"GNU {family}v{short_version}",
        ]
        grants = [
            _GNU_GRANT.format(work=work, title=title, version=short_version)
            for work in ("program", "library")
        ]
        yield f"{family}-{version}", (
            "weak_copyleft" if family == "LGPL" else "copyleft"
        ), names, grants
    for terms, category in _CC_CATEGORIES.items():
        title = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in terms.split('-'))} 4.0"
        yield f"CC-{terms}-4.0", category, [
            f"{title} License",
            f"{title} International License",
        ], []


def get_notice_prefixes() -> list[str]:
    """Return the prefixes that can precede a license name in a one-line notice."""
    phrases = [
        f"{subject}{verb} {article}"
        for subject, verb, article in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES
        )
    ]
    return ["SPDX-License-Identifier: ", "License: ", *phrases]


def built_in_licenses() -> Iterator[dict]:
    """Yield each license with the ``names`` used in notices and its ``texts``, both with and without a title."""
    for license_id, category, names, texts in _iter_license_definitions():
        titles = ["", *names, *(f"The {name}" for name in names)]
        bulleted_texts = (re.sub(r"(?m)^\d\. ", "* ", text) for text in texts)
        yield {
            "license": license_id,
            "category": category,
            "names": [license_id, f"{license_id} License", *names],
            "texts": [
                f"{title}\n{text}"
                for title, text in product(titles, sorted({*texts, *bulleted_texts}))
            ],
        }
    yield {
        "license": NO_LICENSE,
        "category": "proprietary",
        "names": [],
        "texts": ["All rights reserved."],
    }
