"""Templates for common license texts and notices, in the markup of `broadsheet.llm.token_automaton`."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license pattern. `kind` is `phrase` (only hints at a license), `notice` (declares it) or `text` (its terms)."""

    label: str
    kind: str
    markup: str


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    return f'<<var;name="wording";original="{alternatives[0]}";match="{"|".join(alternatives)}">>'


def _replaceable(name: str, max_words: int) -> str:
    return f'<<var;name="{name}";original="{name}";match=".{{1,{max_words}}}">>'


_COPYRIGHT = _optional(f"Copyright {_replaceable('year and holder', 20)}")
_HOLDER = _replaceable("holder", 10)
_SOFTWARE = _one_of("software", "materials")
_LICENSED_UNDER = f"""{_one_of("licensed", "released", "distributed", "published", "available")} under
    {_optional("the terms of")} {_one_of("the", "a", "")}"""
_OPTIONAL_MINOR_VERSION = _optional(".0")
_VERSION = _one_of("version", "v.", "")

_MIT = f"""{_optional("MIT License")} {_COPYRIGHT}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    {_SOFTWARE}, and to permit persons to whom the {_one_of("Software is", "Materials are")} furnished to do so, subject
    to the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
    {_SOFTWARE}. THE {_one_of("SOFTWARE IS", "MATERIALS ARE")} PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
    OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR
    OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
    THE {_SOFTWARE} OR THE USE OR OTHER DEALINGS IN THE {_SOFTWARE}."""

_BSD_CONDITIONS = f"""{_COPYRIGHT}
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: {_optional("1.")} Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. {_optional("2.")} Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_HOLDER} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY {_one_of("EXPRESS", "EXPRESSED")} OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
    LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC = f"""{_optional("ISC License")} {_COPYRIGHT}
    Permission to use, copy, modify, {_one_of("and/or", "and")} distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY SPECIAL, DIRECT,
    INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
    AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
    PERFORMANCE OF THIS SOFTWARE."""

_APACHE_TERMS = (
    '(the "License"); you may not use this file except in compliance with the License.'
)

# GNU licenses as (label, variant, version).
_GNU_LICENSES = [
    ("gpl-2.0", "", "2"),
    ("gpl-3.0", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3.0", "Lesser", "3"),
    ("agpl-3.0", "Affero", "3"),
]

# Creative Commons licenses: short name -> full name.
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notice(variant: str, version: str) -> str:
    return f"""under {_optional("the terms of")} the GNU {variant} General Public License
        {_optional("as published by the Free Software Foundation")} {_optional("either")} {_VERSION} {version}{_OPTIONAL_MINOR_VERSION}"""


def _creative_commons_notice(short_name: str, full_name: str, version: str) -> str:
    name = _one_of(f"CC {short_name}", f"Creative Commons {full_name}")
    return f"{_optional(_LICENSED_UNDER)} {name} {version} {_one_of('International', 'Unported', '')} {_optional('License')}"


TEMPLATES = (
    LicenseTemplate("cc-by", "phrase", "CC BY"),
    LicenseTemplate("gpl", "phrase", "General Public License"),
    LicenseTemplate("reserved", "phrase", "All rights reserved"),
    LicenseTemplate("mit", "text", _MIT),
    LicenseTemplate("isc", "text", _ISC),
    LicenseTemplate("bsd-2-clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    LicenseTemplate(
        "mit", "notice", f"{_LICENSED_UNDER} MIT {_one_of('License', 'Licence')}"
    ),
    LicenseTemplate(
        "apache-2.0",
        "notice",
        f"{_LICENSED_UNDER} Apache License, {_VERSION} 2.0 {_optional(_APACHE_TERMS)}",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "notice",
        f"subject to the terms of the Mozilla Public License, {_VERSION} 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "cc0-1.0",
        "notice",
        f"{_optional(_LICENSED_UNDER)} CC0 1.0 {_optional('Universal')}",
    ),
    *(
        LicenseTemplate(label, "notice", _gnu_notice(variant, version))
        for label, variant, version in _GNU_LICENSES
    ),
    *(
        LicenseTemplate(
            f"cc-{short_name}-{version}",
            "notice",
            _creative_commons_notice(short_name, full_name, version),
        )
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
    ),
)
