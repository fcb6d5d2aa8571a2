"""The signatures of licences, in order of priority.

A rule has a label, its keywords and a pattern. Patterns read a text as lower-case words with one space between them, where
punctuation separates words: "Apache-2.0" reads "apache 2 0". A rule is tried only on texts that hold one of its
keywords as a word. Labels are short SPDX names without a trailing ".0" (Creative Commons: without the version).
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    strength: float


def rule(label: str, keywords: str, pattern: str, strength: float) -> Rule:
    """A rule whose pattern starts and ends at words."""
    return Rule(label, tuple(keywords.split(",")), re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])"), strength)


# Fixed phrases; their labels stand whatever else is found.
PHRASES = [
    rule("mit", "license", "under the mit license", 1.0),
    rule("apache-2", "license", "apache license version 2", 1.0),
    rule("cc-by-nc", "cc", "cc by nc", 1.0),
]

# SPDX identifiers, which stand behind "SPDX-License-Identifier:" or in the addresses of licence texts.
IDENTIFIERS = """
0BSD AFL-1.1 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 BlueOak-1.0.0
BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CAL-1.0 CC-BY-3.0 CC-BY-4.0
CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CDLA-Permissive-2.0
CDLA-Sharing-1.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0 ECL-2.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.2 GFDL-1.3
GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng LPL-1.02 LPPL-1.3c MirOS MIT MIT-0 MPL-1.1 MPL-2.0
MS-PL MS-RL MulanPSL-2.0 NASA-1.3 NCSA ODbL-1.0 ODC-By-1.0 OFL-1.1 OLDAP-2.8 OpenSSL OSL-3.0 PDDL-1.0 PHP-3.01 PostgreSQL PSF-2.0
Python-2.0 QPL-1.0 Ruby SISSL SSPL-1.0 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1
""".split()

# Wording of grants and conditions that only one licence uses: label, keywords, pattern.
WORDING = """
mit-0 | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd-4-clause | redistribution | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause | endorse | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software without specific prior written permission
bsd-2-clause | redistributions | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that
bsl-1 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
apache-2 | apache | apache org licenses license 2 0(?: txt| html)?
apache-2 | compliance | you may not use this file except in compliance with the license
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to(?: public licen[cs]e)?
mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public licen[cs]e v(?:ersion)? ?2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public licen[cs]e version 1 1
cddl-1 | cddl,development | the contents of this file are subject to the terms of the common development and distribution licen[cs]e
epl-2 | eclipse | made available under the terms of the eclipse public licen[cs]e v(?:ersion)? ?2 0
epl-1 | eclipse | made available under the terms of the eclipse public licen[cs]e v(?:ersion)? ?1 0
gpl | gnu | you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e
lgpl | gnu | you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[cs]e
agpl | affero | you can redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gfdl | gnu | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[cs]e
ofl-1.1 | font | this font software is licensed under the sil open font licen[cs]e version 1 1
cc0-1 | waived | to the extent possible under law .{1,120}? has waived all copyright and related or neighbou?ring rights
psf-2 | python | psf is making python available to licensee on an as is basis
openssl | openssl | this product includes software developed by the openssl project
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
hpnd | hereby | permission to use copy modify and distribute this software and its documentation for any purpose (?:and without fee )?is hereby granted
postgresql | hereby | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
json | evil | the software shall be used for good not evil
beerware | beer | buy me a beer in return
busl-1.1 | business | business source licen[cs]e 1 1
commons-clause | clause | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
public-domain | domain | (?:placed|released|dedicated|is) (?:in|into|to) the public domain
public-domain | dedication | public domain dedication
proprietary | reserved | all rights reserved
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | unauthori[sz]ed,unauthorized,unauthorised | unauthori[sz]ed (?:copying|reproduction|distribution)(?: \\S+){0,8} (?:is )?(?:strictly )?prohibited
proprietary | reproduced | no part of this (?:publication|book|document|work|website|site) may be reproduced
proprietary | consent | may not be (?:copied|reproduced|distributed|republished)(?: \\S+){0,8} without (?:the )?(?:prior |express |written )+(?:consent|permission)
""".strip().splitlines()

# Names of licences: label, keywords, pattern.
NAMES = """
mit-0 | license,licence | mit no attribution licen[cs]e
x11 | license,licence | (?:the )?(?:mit )?x11 licen[cs]e
mit | license,licence | (?:the )?(?:mit|expat) (?:x11 )?(?:open source )?(?:software )?licen[cs]e
apache-2 | apache | apache (?:software |public )?licen[cs]e (?:v|version )?2(?: 0)?
apache-2 | apache | apache (?:v|version )?2(?: 0)? licen[cs]e
apache-1.1 | apache | apache (?:software )?licen[cs]e (?:v|version )?1 1
apache-1 | apache | apache (?:software )?licen[cs]e (?:v|version )?1 0
apache | apache | apache (?:software |public )?licen[cs]e
bsd-4-clause | bsd | (?:original|old|4 clause|four clause) bsd(?: licen[cs]e)?
bsd-4-clause | bsd | bsd (?:4|four) clause(?: licen[cs]e)?
bsd-3-clause | bsd | (?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?
bsd-3-clause | bsd | bsd (?:3|three) clause(?: licen[cs]e)?
bsd-2-clause | bsd | (?:simplified|free|2 clause|two clause) bsd(?: licen[cs]e)?
bsd-2-clause | bsd | bsd (?:2|two) clause(?: licen[cs]e)?
0bsd | bsd,0bsd | (?:zero clause bsd|0bsd|bsd zero clause)(?: licen[cs]e)?
bsd | bsd | bsd (?:style )?licen[cs]e
isc | isc | isc licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
bsl-1 | boost | boost software licen[cs]e(?: (?:v|version )?1 0)?
unlicense | unlicense | the unlicense
wtfpl | wtfpl | wtfpl(?: licen[cs]e)?
mpl-2 | mozilla,mpl | (?:mozilla public licen[cs]e|mpl) (?:v|version )?2(?: 0)?
mpl-1.1 | mozilla,mpl | (?:mozilla public licen[cs]e|mpl) (?:v|version )?1 1
mpl | mozilla | mozilla public licen[cs]e
epl-2 | eclipse,epl | (?:eclipse public licen[cs]e|epl) (?:v|version )?2(?: 0)?
epl-1 | eclipse,epl | (?:eclipse public licen[cs]e|epl) (?:v|version )?1(?: 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1 | eclipse | eclipse distribution licen[cs]e(?: (?:v|version )?1 0)?
cddl-1.1 | cddl,development | (?:common development and distribution licen[cs]e|cddl)(?: cddl)? (?:v|version )?1 1
cddl-1 | cddl,development | (?:common development and distribution licen[cs]e|cddl)(?: cddl)?(?: (?:v|version )?1 0)?
cpl-1 | common | common public licen[cs]e(?: (?:v|version )?1 0)?
cpal-1 | attribution | common public attribution licen[cs]e(?: (?:v|version )?1 0)?
ipl-1 | ibm | ibm public licen[cs]e(?: (?:v|version )?1 0)?
eupl-1.2 | union,eupl | (?:european union public licen[cs]e|eupl) (?:v|version )?1 2
eupl-1.1 | union,eupl | (?:european union public licen[cs]e|eupl) (?:v|version )?1 1
eupl | union,eupl | (?:european union public licen[cs]e|eupl)
artistic-2 | artistic | (?:the )?artistic licen[cs]e (?:v|version )?2(?: 0)?
artistic-1 | artistic | (?:the )?artistic licen[cs]e(?: (?:v|version )?1(?: 0)?)?
perl | perl | (?:under )?the same terms as perl(?: itself)?
ruby | ruby | (?:the )?ruby licen[cs]e
php-3.01 | php | php licen[cs]e(?: (?:v|version )?3 01)?
python-2 | python | python (?:software foundation )?licen[cs]e(?: (?:v|version )?2(?: 0)?)?
postgresql | postgresql | (?:the )?postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
w3c | w3c | w3c (?:software (?:notice and|and document notice and)? ?)?licen[cs]e
ofl-1.1 | font,ofl | (?:sil )?open font licen[cs]e(?: (?:v|version )?1 1)?
afl-3 | academic | academic free licen[cs]e(?: (?:v|version )?3 0)?
osl-3 | license,licence | open software licen[cs]e(?: (?:v|version )?3 0)?
ecl-2 | educational | educational community licen[cs]e(?: (?:v|version )?2 0)?
upl-1 | universal | universal permissive licen[cs]e(?: (?:v|version )?1 0)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl-2 | apple | apple public source licen[cs]e(?: (?:v|version )?2 0)?
qpl-1 | qpl | q public licen[cs]e
lppl-1.3c | latex,lppl | latex project public licen[cs]e
vim | vim | vim licen[cs]e
zpl-2.1 | zope | zope public licen[cs]e
cecill-2.1 | cecill | cecill (?:v|version )?2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
cecill | cecill | (?:licence )?cecill
mulanpsl-2 | mulan | mulan permissive software licen[cs]e(?: (?:v|version )?2)?
blueoak-1.0 | oak | blue oak model licen[cs]e(?: 1 0 0)?
odbl-1 | odbl,database | (?:open (?:data commons )?(?:open )?database licen[cs]e|odbl)(?: (?:v|version )?1 0)?
odc-by-1 | commons | open data commons attribution licen[cs]e
pddl-1 | commons,pddl | (?:open data commons )?public domain dedication and licen[cs]e
cdla-permissive-2 | data | community data licen[cs]e agreement permissive(?: (?:v|version )?2 0)?
cdla-sharing-1 | data | community data licen[cs]e agreement sharing(?: (?:v|version )?1 0)?
sspl-1 | sspl,server | (?:server side public licen[cs]e|sspl)(?: (?:v|version )?1)?
elastic-2 | elastic | elastic licen[cs]e(?: (?:v|version )?2(?: 0)?)?
busl-1.1 | business,busl | (?:business source licen[cs]e|busl)(?: (?:v|version )?1 1)?
polyform-noncommercial-1 | polyform | polyform noncommercial licen[cs]e
openrail | openrail | (?:creativeml |bigscience |bigcode )?openrail(?: m)?
llama | llama | llama (?:2 |3 |3 1 )?community licen[cs]e
ogl-3 | ogl,government | (?:open government licen[cs]e|ogl)(?: (?:v|version )?3(?: 0)?)?
etalab-2 | etalab | (?:licence ouverte|open licence) etalab(?: 2 0)?
cc0-1 | cc0 | cc0(?: 1 0)?(?: universal)?
""".strip().splitlines()

# The licences of two families differ by name and version only: label, keywords, names, versions.
GNU = [
    ("agpl", "affero,agpl,agplv3", r"(?:gnu )?affero general public licen[cs]e|(?:gnu )?agpl", "3"),
    ("lgpl", "lesser,library,lgpl,lgplv3,lgplv2", r"(?:gnu )?(?:lesser|library) general public licen[cs]e|(?:gnu )?lgpl", "3 2.1 2"),
    ("gpl", "general,gpl,gplv3,gplv2", r"(?:gnu )?general public licen[cs]e|(?:gnu )?gpl", "3 2 1"),
    ("gfdl", "documentation,gfdl", r"(?:gnu )?free documentation licen[cs]e|gfdl", "1.3 1.2 1.1"),
]
CREATIVE_COMMONS = {
    "cc-by-nc-nd": "by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "cc-by-nc-sa": "by nc sa|attribution non ?commercial share ?alike",
    "cc-by-nc": "by nc|attribution non ?commercial",
    "cc-by-nd": "by nd|attribution no ?deriv(?:ative)?s?(?: works)?",
    "cc-by-sa": "by sa|attribution share ?alike",
    "cc-by": "by|attribution",
    "cc0-1": "zero",
    "cc": "licen[cs]ed?",
}


def short_label(identifier: str) -> str:
    """The label of an SPDX identifier."""
    label = identifier.lower()
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc-") else label.removesuffix(".0")


def _written(block: list[str], strength: float) -> list[Rule]:
    return [rule(*(part.strip() for part in line.split("|", 2)), strength) for line in block]


def _identifier_rules() -> list[Rule]:
    found = []
    for identifier in sorted(IDENTIFIERS, key=len, reverse=True):
        words = re.sub(r"[^a-z0-9]+", " ", identifier.lower())
        addresses = f"(?:spdx|opensource) org licen[cs]es? {words}"
        found.append(rule(short_label(identifier), "spdx,opensource", f"spdx license identifier {words}|{addresses}", 1.0))
    return found


def _family_rules() -> list[Rule]:
    found = []
    for label, keywords, names, versions in GNU:
        for version in versions.split():
            number = version.replace(".", " ") + ("" if "." in version else "(?: 0)?")
            found.append(rule(f"{label}-{version}", keywords, f"(?:{names}) ?(?:either )?(?:v ?|version )?{number}(?: or (?:any )?(?:later|newer)(?: version)?)?", 0.9))
        found.append(rule(label, keywords, names, 0.8))
    for label, names in CREATIVE_COMMONS.items():
        version = "(?: (?:[1-4] [05]))?(?: (?:international|unported|generic))?(?: licen[cs]e)?"
        found.append(rule(label, "cc,creative,creativecommons", f"(?:cc|creative commons|creativecommons org (?:licenses|publicdomain)) (?:{names}){version}", 0.9))
    return found


# In order of priority: exact identifiers, wording, versions of a family, names.
SIGNATURES = [*_identifier_rules(), *_written(WORDING, 1.0), *_family_rules(), *_written(NAMES, 0.8)]
