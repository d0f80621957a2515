"""Catalog of known license sentences and the sentence sequence that identifies each license.

Patterns must match a whole normalized sentence: lowercase, with punctuation replaced by single
spaces, so ``Apache-2.0`` becomes ``apache 2 0``. The wording comes from the published license
texts, and licenses are named by their SPDX identifier where one exists.
"""

import re
from hashlib import sha256
from typing import NamedTuple


class Rule(NamedTuple):
    """A license's sequence of sentence IDs. ``a|b`` matches either ID, and ``a?`` is optional."""

    license: str
    sentences: str


class Passage(NamedTuple):
    """A long text that is matched as a single sentence by the ``digest`` of its normalized form."""

    opening: str
    length: int
    digest: str

    @classmethod
    def of(cls, text: str) -> "Passage":
        cleaned = re.sub(r"\bhttps?://\S*", "", text.lower()).replace(
            "licenc", "licens"
        )
        words = re.findall(r"[^\W_]+", re.sub(r"(?<=[0-9])\+", " or later ", cleaned))
        normalized = " ".join(words)
        return cls(
            " ".join(words[:7]),
            len(normalized),
            sha256(normalized.encode()).hexdigest()[:16],
        )


# Ordered from least to most restrictive. Unknown terms rank high because they could say anything.
USAGE_CATEGORIES = ["public_domain", "permissive", "copyleft", "unknown", "restricted"]

# Name wildcards exclude restrictive words so that an added condition cannot match as a name.
_RESTRICTIVE_WORDS_PATTERN = r"not?|non\w*|never|nothing|only|except|unless|must|may|shall|cannot|prohibit\w*|forbid\w*"
_WORD_PATTERN = rf"(?!(?:{_RESTRICTIVE_WORDS_PATTERN}|commercial\w*|use|under)\b)[^ ]+"
_NAME_PATTERN = f"{_WORD_PATTERN}(?: {_WORD_PATTERN}){{0,15}}"
_WORK_TITLE_PATTERN = f"(?=(?:[^ ]++ ){{1,3}}is ){_NAME_PATTERN}"
_COPYRIGHT_PATTERN = f"copyright (?:c|[0-9]{{4}}|yyyy)(?: {_NAME_PATTERN})?"

SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of"
    " this software and associated documentation files the software to deal in the software"
    " without restriction including without limitation the rights to use copy modify merge publish"
    " distribute sublicense and or sell copies of the software and to permit persons to whom the"
    " software is furnished to do so subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice"
    " (?:including the next paragraph )?shall be included in all copies or substantial portions of"
    " the software",
    "mit_as_is": "the software is provided as is without warranty of any kind express or implied"
    " including but not limited to the warranties of merchantability fitness for a particular"
    " purpose and non ?infringement",
    "mit_liability": f"in no event shall {_NAME_PATTERN} be liable for any claim damages or other"
    " liability whether in an action of contract tort or otherwise arising from out of or in"
    " connection with the software or the use or other dealings in the software",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any"
    " purpose with or without fee is hereby granted provided that the above copyright notice and"
    " this permission notice appear in all copies",
    "isc_as_is": f"the software is provided as is and {_NAME_PATTERN} disclaims? all warranties with"
    " regard to this software including all implied warranties of merchantability and fitness",
    "isc_liability": f"in no event shall {_NAME_PATTERN} be liable for any special direct indirect or"
    " consequential damages or any damages whatsoever resulting from loss of use data or profits"
    " whether in an action of contract negligence or other tortious action arising out of or in"
    " connection with the use or performance of this software",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification"
    " are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list"
    " of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this"
    " list of conditions and the following disclaimer in the documentation and or other materials"
    " provided with the distribution",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must"
    " display the following acknowledge?ment",
    "bsd_credit": f"this product includes software developed by {_NAME_PATTERN}",
    "bsd_endorsement": f"(?:neither the names? of {_NAME_PATTERN} may|the names? of {_NAME_PATTERN} may not) be"
    " used to endorse or promote products derived from this software without specific prior"
    " written permission",
    "bsd_as_is": f"this software is provided by {_NAME_PATTERN} as is and any express(?:ed)? or implied"
    " warranties including but not limited to the implied warranties of merchantability and"
    " fitness for a particular purpose are disclaimed",
    "bsd_liability": f"in no event shall {_NAME_PATTERN} be liable for any direct indirect incidental"
    " special exemplary or consequential damages including but not limited to procurement of"
    " substitute goods or services loss of use data or profits or business interruption however"
    " caused and on any theory of liability whether in contract strict liability or tort including"
    " negligence or otherwise arising in any way out of the use of this software even if advised"
    " of the possibility of such damage",
    "zlib_as_is": "this software is provided as is without any express or implied warranty",
    "zlib_liability": f"in no event will {_NAME_PATTERN} be held liable for any damages arising from the"
    " use of this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including"
    " commercial applications and to alter it and redistribute it freely subject to the following"
    " restrictions",
    "zlib_origin": "the origin of this software must not be misrepresented you must not claim that"
    " you wrote the original software",
    "zlib_credit": "if you use this software in a product an acknowledge?ment in the product"
    " documentation would be appreciated but is not required",
    "zlib_altered": "altered source versions must be plainly marked as such and must not be"
    " misrepresented as being the original software",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute this"
    " software either in source code form or as a compiled binary for any purpose commercial or"
    " non commercial and by any means",
    "unlicense_dedication": "in jurisdictions that recognize copyright laws the author or authors"
    " of this software dedicate any and all copyright interest in the software to the public"
    " domain",
    "unlicense_benefit": "we make this dedication for the benefit of the public at large and to"
    " the detriment of our heirs and successors",
    "unlicense_intent": "we intend this dedication to be an overt act of relinquishment in"
    " perpetuity of all present and future rights to this software under copyright law",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "(?:you may obtain a copy of the license at )?unless required by applicable"
    " law or agreed to in writing software distributed under the license is distributed on an as"
    " is basis without warranties or conditions of any kind either express or implied",
    "apache_details": "see the license for the specific language governing permissions and"
    " limitations under the license",
    "gnu_free": f"{_WORK_TITLE_PATTERN} is free software",
    "gnu_no_warranty": f"{_WORK_TITLE_PATTERN} is distributed in the hope that it will be useful but without any"
    " warranty(?: without even the implied warranty of merchantability or fitness for a particular"
    " purpose)?",
    "gnu_details": "see the gnu (?:affero |lesser |library )?general public license for more"
    " details",
    "gnu_copy": "you should have received a copy of the gnu (?:affero |lesser |library )?general"
    f" public license along with {_NAME_PATTERN}(?: if not write to {_NAME_PATTERN})?",
    "mpl_copy": "if a copy of the mpl was not distributed with this file you can obtain one at",
    "all_rights_reserved": f"(?:{_COPYRIGHT_PATTERN} )?(?:all rights reserved|alle rechte vorbehalten"
    "|tous droits réservés|todos los derechos reservados)",
    "copyright": _COPYRIGHT_PATTERN,
}

# Fingerprints of the long licenses, computed from their published texts with ``Passage.of``.
PASSAGES = {
    "text:Apache-2.0": Passage(
        "apache license version 2 0 january 2004", 8_837, "bce3807bc210c587"
    ),
    "apache_appendix": Passage(
        "appendix how to apply the apache license", 513, "5632e3d7e64b7ad9"
    ),
    "text:CC0-1.0": Passage(
        "creative commons legal code cc0 1 0", 6_692, "96bdc7f63190fb4b"
    ),
    "text:GPL-2.0-only": Passage(
        "gnu general public license version 2 june", 17_200, "0bfb659bf7eeb992"
    ),
    "text:GPL-3.0-only": Passage(
        "gnu general public license version 3 29", 33_388, "efe21aeffc44c38f"
    ),
    "text:LGPL-2.1-only": Passage(
        "gnu lesser general public license version 2", 25_300, "a9cc8dda4023821e"
    ),
    "text:LGPL-3.0-only": Passage(
        "gnu lesser general public license version 3", 7_150, "6054c6b7ad96b463"
    ),
    "text:MPL-2.0": Passage(
        "mozilla public license version 2 0 1", 14_316, "583cbd5b31273976"
    ),
}

# License notice sentences, where @ is a placeholder for any name in ``NOTICE_NAME_PATTERNS``. Each
# must contain one of ``NOTICE_KEYWORDS``. SPDX exceptions only grant additional permissions.
_SINGLE_LICENSE_PATTERN = (
    "(?:the |an? )?(?:gnu )?@(?: (?:international|unported|universal|public|licenses?|@)){0,4}"
    f"(?: with (?:{_WORD_PATTERN} ){{1,2}}(?:exception(?: [0-9] [0-9])?|note))?"
)
_LICENSE_LIST_PATTERN = f"(?:either )?{_SINGLE_LICENSE_PATTERN}(?: (?:or|and|and or) {_SINGLE_LICENSE_PATTERN}){{0,20}}(?: at your option)?"
NOTICE_SENTENCE_PATTERN = "|".join(
    [
        f"(?:{_NAME_PATTERN} (?:is|are) )?(?:dual )?(?:licensed|released|distributed|published|available"
        f"|provided) under (?:the terms of )?{_LICENSE_LIST_PATTERN}",
        f"{_NAME_PATTERN} (?:is|are) (?:subject to the terms of|governed by) {_LICENSE_LIST_PATTERN}",
        f"(?:{_NAME_PATTERN} is free software )?you can redistribute it and or modify it under the terms of"
        f" {_LICENSE_LIST_PATTERN}",
        "licensed under the @ the license you may not use this file except in compliance with the"
        " license",
        f"(?:spdx license identifier|license) {_LICENSE_LIST_PATTERN}",
        "(?:the )?@ license(?: @)?",
    ]
)
NOTICE_KEYWORDS = ["under ", "licens"]

# These keywords mark a sentence as license-related even if it matches no known pattern.
LEGAL_KEYWORDS = [
    *(
        "licens",
        "copyright",
        "redistribut",
        "public domain",
        "creative commons",
        "rights reserved",
    ),
    *("permission is", "commercial use", "noncommercial", "non commercial"),
]
# A sentence near a license that matches both patterns is treated as an additional condition.
CONDITION_PATTERNS = [
    r"us(?:e|ed|ing|age)|sell|sold|(?:re)?sale|cop(?:y|ied|ying)|distribut\w+|modif\w+|train\w*"
    r"|commercial\w*|purposes?|profit",
    _RESTRICTIVE_WORDS_PATTERN,
]


def _build_gnu_licenses() -> list[tuple[str, str, str]]:
    families = {
        "AGPL": ("affero ", ["3.0"]),
        "LGPL": ("(?:lesser|library) ", ["2.1", "2.0", "3.0"]),
        "GPL": ("", ["2.0", "3.0"]),
    }
    fsf_suffix = "(?: as published by the free software foundation)?"
    licenses = []
    for family, (prefix, versions) in families.items():
        name_pattern = (
            f"(?:{prefix}general public license|{family.lower()}){fsf_suffix}"
        )
        for version in versions:
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            versioned_name = f"{name_pattern}(?: (?:either )?version | ?v ?| ){version_pattern}(?: of the license)?"
            or_later_pattern = (
                f"{versioned_name} or (?:at your option )?(?:any )?later(?: version)?"
            )
            licenses.append(
                (f"{family}-{version}-or-later", "copyleft", or_later_pattern)
            )
            only_pattern = f"{versioned_name}(?: only)?{fsf_suffix}"
            licenses.append((f"{family}-{version}-only", "copyleft", only_pattern))
        licenses.append((family, "copyleft", name_pattern))
    return licenses


def _build_creative_commons_licenses() -> list[tuple[str, str, str]]:
    term_patterns = {
        "BY": "(?:by|attribution)",
        "NC": "(?:nc|non ?commercial)",
        "ND": "(?:nd|no ?deriv[a-z]*)",
        "SA": "(?:sa|share ?alike)",
    }
    usage_by_terms = dict.fromkeys(
        ["BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND"], "restricted"
    )
    licenses = []
    for terms, usage in (
        usage_by_terms | {"BY-SA": "copyleft", "BY": "permissive"}
    ).items():
        name_pattern = " ".join(
            ["(?:cc|creative commons)", *map(term_patterns.get, terms.split("-"))]
        )
        for version in ("2.0", "2.5", "3.0", "4.0"):
            licenses.append(
                (
                    f"CC-{terms}-{version}",
                    usage,
                    f"{name_pattern} {version.replace('.', ' ')}",
                )
            )
        licenses.append((f"CC-{terms}", usage, name_pattern))
    return licenses


# (license, usage category, name pattern). A longer name must precede any name that is its prefix.
_NAMED_LICENSES = [
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    (
        "Apache-2.0",
        "permissive",
        "apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?",
    ),
    *[
        (f"BSD-{n}-Clause", "permissive", f"bsd {n} clause|{n} clause bsd")
        for n in (2, 3, 4)
    ],
    ("BSD", "permissive", "bsd"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) (?:version |v ?)?2(?: 0)?"),
    ("Unlicense", "public_domain", "unlicense"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)(?: 1 0)?"),
    *_build_gnu_licenses(),
    *_build_creative_commons_licenses(),
]
NOTICE_NAME_PATTERNS = {
    f"notice:{name}": pattern for name, _, pattern in _NAMED_LICENSES
}

# This boilerplate can precede any license, so it applies only when no license is granted.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"
USAGE_BY_LICENSE = {name: usage for name, usage, _ in _NAMED_LICENSES} | {
    ALL_RIGHTS_RESERVED: "restricted"
}

_BSD_BASE_CLAUSES = "bsd_grant bsd_source bsd_binary"
_BSD_DISCLAIMER = "bsd_as_is bsd_liability?"
_ZLIB_CLAUSES = "zlib_grant zlib_origin zlib_credit? zlib_altered zlib_notice"
_UNLICENSE_CLAUSES = (
    "unlicense_grant? unlicense_dedication? unlicense_benefit? unlicense_intent?"
)
# Sentences that follow the notice in each license family's standard file header.
_HEADER_CLAUSES = {
    "GPL": "gnu_no_warranty? gnu_details? gnu_copy?",
    "Apache": "apache_copy? apache_as_is? apache_details?",
    "MPL": "mpl_copy?",
}


def _build_notice_rule(name: str) -> Rule:
    header = next(
        (clauses for family, clauses in _HEADER_CLAUSES.items() if family in name), ""
    )
    return Rule(name, f"gnu_free? notice:{name} {header}")


# If several rules match at the same sentence, the first takes priority and consumes its sentences.
RULES = [
    Rule(
        "BSD-4-Clause",
        f"{_BSD_BASE_CLAUSES} bsd_advertising bsd_credit? bsd_endorsement {_BSD_DISCLAIMER}",
    ),
    Rule("BSD-3-Clause", f"{_BSD_BASE_CLAUSES} bsd_endorsement {_BSD_DISCLAIMER}"),
    Rule("BSD-2-Clause", f"{_BSD_BASE_CLAUSES} {_BSD_DISCLAIMER}"),
    Rule("MIT", "mit_grant mit_notice mit_as_is mit_liability?"),
    Rule("ISC", "isc_grant isc_as_is isc_liability?"),
    Rule("Zlib", f"zlib_as_is zlib_liability? {_ZLIB_CLAUSES}"),
    Rule(
        "Unlicense", f"unlicense_release {_UNLICENSE_CLAUSES} mit_as_is? mit_liability?"
    ),
    Rule("Apache-2.0", "text:Apache-2.0 apache_appendix"),
    *[
        Rule(name.removeprefix("text:"), name)
        for name in PASSAGES
        if name.startswith("text:")
    ],
    *[_build_notice_rule(name) for name, _, _ in _NAMED_LICENSES],
    Rule(ALL_RIGHTS_RESERVED, "all_rights_reserved"),
]
