"""Signature rules for license detection.

Each rule is a line with three fields: a label, a keyword and a regular expression. The expression is matched
on word boundaries against normalised text, in which A-Z are lowercased and each run of ASCII punctuation and
whitespace is collapsed to one space, so "Apache-2.0" becomes "apache 2 0". Every match must contain the keyword.
The ``VERSION`` macro matches version number prefixes, and ``LATER`` matches variants of "or any later version".

Tiers are listed in descending order of confidence, which is also their priority.
"""

from typing import NamedTuple

_MACROS = {
    "VERSION": "(?:as published by the free software foundation )?(?:either )?(?:version |ver |v ?)?",
    "LATER": "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "LICENSE": "licen[cs]e",
    "COMMONS": "creative commons (?:licen[cs]e )?attribution",
}

# Statements that a license does not apply, or applies with an exception or additional clause.
_QUALIFIED_RULES = """
disclaimed not not (?:licen[cs]ed|released|distributed|available|covered) (?:under|by) (?:the |an? )?(?:[^ ]+ ){1,4}?LICENSE
disclaimed longer no longer (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:[^ ]+ ){1,4}?LICENSE
apache-2.0-with-llvm-exception llvm apache (?:LICENSE )?VERSION2 0 with (?:the )?llvm exceptions?
gpl-2.0-with-classpath-exception classpath (?:gpl ?|general public LICENSE )VERSION2(?: 0)?(?: only)? with (?:the )?classpath exception
gpl-2.0-with-linux-syscall-note syscall gpl 2 0(?: only| or later)? with linux syscall note
gpl-3.0-with-gcc-exception gcc gcc runtime library exception
gpl-with-font-exception font (?:gpl|general public LICENSE) with (?:the )?font exception
commons-clause clause (?:(?:mit|apache)(?: LICENSE)?(?: VERSION2 0)? with (?:the )?)?commons clause
"""

# License names with a version or variant.
_VERSIONED_RULES = """
agpl-3.0-or-later affero (?:gnu )?affero general public LICENSE VERSION3(?: 0)?LATER
agpl-3.0 affero (?:gnu )?affero general public LICENSE VERSION3(?: 0)?
agpl-3.0 affero version 3 of the gnu affero general public LICENSE
agpl-1.0 affero affero general public LICENSE VERSION1(?: 0)?
agpl-3.0-or-later agpl agpl VERSION3(?: 0)?LATER
agpl-3.0 agpl agpl VERSION3(?: 0)?
agpl-3.0 agplv3 agplv3
lgpl-3.0-or-later lesser (?:gnu )?lesser general public LICENSE VERSION3(?: 0)?LATER
lgpl-3.0 lesser (?:gnu )?lesser general public LICENSE VERSION3(?: 0)?
lgpl-2.1-or-later lesser (?:gnu )?lesser general public LICENSE VERSION2 1LATER
lgpl-2.1 lesser (?:gnu )?lesser general public LICENSE VERSION2 1
lgpl-2.0-or-later library (?:gnu )?library general public LICENSE VERSION2(?: 0)?LATER
lgpl-2.0 library (?:gnu )?library general public LICENSE VERSION2(?: 0)?
lgpl-3.0-or-later lgpl lgpl VERSION3(?: 0)?LATER
lgpl-3.0 lgpl lgpl VERSION3(?: 0)?
lgpl-2.1-or-later lgpl lgpl VERSION2 1LATER
lgpl-2.1 lgpl lgpl VERSION2 1
lgpl-2.0 lgpl lgpl VERSION2(?: 0)?
lgpl-3.0 lgplv3 lgplv3
lgpl-2.1 lgplv2 lgplv2 1
gpl-3.0-or-later general (?:gnu )?general public LICENSE VERSION3(?: 0)?LATER
gpl-3.0 general (?:gnu )?general public LICENSE VERSION3(?: 0)?
gpl-3.0 gnu version 3 of the gnu general public LICENSE
gpl-2.0-or-later general (?:gnu )?(?<!lesser )general public LICENSE VERSION2(?: 0)?LATER
gpl-2.0 general (?:gnu )?(?<!lesser )general public LICENSE VERSION2(?: 0)?
gpl-2.0 gnu version 2 of the gnu general public LICENSE
gpl-1.0 gnu gnu general public LICENSE VERSION1(?: 0)?
gpl-3.0-or-later gpl gpl VERSION3(?: 0)?LATER
gpl-3.0 gpl gpl VERSION3(?: 0)?
gpl-2.0-or-later gpl gpl VERSION2(?: 0)?LATER
gpl-2.0 gpl gpl VERSION2(?: 0)?
gpl-3.0-or-later gplv3 gplv3LATER
gpl-3.0 gplv3 gplv3
gpl-2.0-or-later gplv2 gplv2LATER
gpl-2.0 gplv2 gplv2
gfdl-1.3 documentation free documentation LICENSE VERSION1 3
gfdl-1.2 documentation free documentation LICENSE VERSION1 2
gfdl-1.1 documentation free documentation LICENSE VERSION1 1
gfdl-1.3 gfdl gfdl VERSION1 3
apache-2.0 apache apache (?:software )?LICENSE VERSION2(?: 0)?
apache-2.0 apache apache VERSION2(?: 0)? licen[cs]ed?
apache-2.0 apache (?:identifier|licen[cs]e|under|under the) apache 2 0
apache-1.1 apache apache (?:software )?LICENSE VERSION1 1
apache-1.0 apache apache (?:software )?LICENSE VERSION1 0
mit-0 mit mit (?:no attribution|0)(?: LICENSE)?
mit spdx spdx LICENSE identifier mit(?! 0)
isc spdx spdx LICENSE identifier isc
zlib spdx spdx LICENSE identifier zlib
bsd-4-clause bsd (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd LICENSE)
bsd-3-clause-clear bsd (?:bsd 3 clause clear|clear bsd LICENSE)
bsd-3-clause bsd (?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd LICENSE)
bsd-2-clause-patent bsd bsd (?:2 clause )?(?:plus )?patent
bsd-2-clause bsd (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd LICENSE)
0bsd bsd (?:bsd zero clause|zero clause bsd)
0bsd 0bsd 0bsd
mpl-2.0 mozilla mozilla public LICENSE VERSION2(?: 0)?
mpl-1.1 mozilla mozilla public LICENSE VERSION1 1
mpl-1.0 mozilla mozilla public LICENSE VERSION1 0
mpl-2.0 mpl mpl VERSION2(?: 0)?
mpl-1.1 mpl mpl VERSION1 1
epl-2.0 eclipse eclipse public LICENSE VERSION2(?: 0)?
epl-1.0 eclipse eclipse public LICENSE VERSION1(?: 0)?
epl-2.0 epl epl VERSION2 0
epl-1.0 epl epl VERSION1 0
cddl-1.1 distribution common development and distribution LICENSE (?:cddl )?VERSION1 1
cddl-1.0 distribution common development and distribution LICENSE (?:cddl )?VERSION1 0
cddl-1.1 cddl cddl VERSION1 1
cddl-1.0 cddl cddl VERSION1 0
eupl-1.2 european european union public LICENSE (?:eupl )?VERSION1 2
eupl-1.1 european european union public LICENSE (?:eupl )?VERSION1 1
eupl-1.2 eupl eupl VERSION1 2
eupl-1.1 eupl eupl VERSION1 1
artistic-2.0 artistic artistic (?:LICENSE )?VERSION2 0
artistic-1.0 artistic artistic (?:LICENSE )?VERSION1 0
afl-3.0 academic academic free LICENSE (?:afl )?VERSION3 0
afl-2.1 academic academic free LICENSE (?:afl )?VERSION2 1
osl-3.0 software open software LICENSE (?:osl )?VERSION3 0
ofl-1.1 font (?:sil )?open font LICENSE VERSION1 1
ofl-1.1 ofl ofl VERSION1 1
lppl-1.3 latex latex project public LICENSE VERSION1 3[a-c]?
php-3.01 php (?:php LICENSE VERSION3 01|version 3 01 of the php LICENSE)
zpl-2.1 zope zope public LICENSE (?:zpl )?VERSION2 1
apsl-2.0 apple apple public source LICENSE VERSION2 0
cecill-2.1 cecill cecill (?:LICENSE )?VERSION2 1
cecill-b cecill cecill b
cecill-c cecill cecill c
busl-1.1 business business source LICENSE VERSION1 1
busl-1.1 busl busl 1 1
elastic-2.0 elastic elastic LICENSE VERSION2(?: 0)?
mulanpsl-2.0 mulan mulan (?:psl|permissive software LICENSE) VERSION2
polyform-noncommercial polyform polyform non ?commercial
polyform-shield polyform polyform shield
polyform-small-business polyform polyform small business
cdla-permissive permissive (?:cdla|community data LICENSE agreement) permissive
cdla-sharing sharing (?:cdla|community data LICENSE agreement) sharing
cc-by-nc-nd-4.0 cc cc by nc nd 4 0
cc-by-nc-nd-3.0 cc cc by nc nd 3 0
cc-by-nc-sa-4.0 cc cc by nc sa 4 0
cc-by-nc-sa-3.0 cc cc by nc sa 3 0
cc-by-nc-sa-2.0 cc cc by nc sa 2 0
cc-by-nc-4.0 cc cc by nc 4 0
cc-by-nc-3.0 cc cc by nc 3 0
cc-by-nc-2.0 cc cc by nc 2 0
cc-by-nd-4.0 cc cc by nd 4 0
cc-by-nd-3.0 cc cc by nd 3 0
cc-by-sa-4.0 cc cc by sa 4 0
cc-by-sa-3.0 cc cc by sa 3 0
cc-by-sa-2.5 cc cc by sa 2 5
cc-by-sa-2.0 cc cc by sa 2 0
cc-by-4.0 cc cc by 4 0
cc-by-3.0 cc cc by 3 0
cc-by-2.5 cc cc by 2 5
cc-by-2.0 cc cc by 2 0
cc-by-nc-nd-4.0 attribution COMMONS non ?commercial no ?deriv(?:ative)?s 4 0
cc-by-nc-nd-3.0 attribution COMMONS non ?commercial no ?deriv(?:s|atives|ative works) 3 0
cc-by-nc-sa-4.0 attribution COMMONS non ?commercial share ?alike 4 0
cc-by-nc-sa-3.0 attribution COMMONS non ?commercial share ?alike 3 0
cc-by-nc-4.0 attribution COMMONS non ?commercial 4 0
cc-by-nc-3.0 attribution COMMONS non ?commercial 3 0
cc-by-nd-4.0 attribution COMMONS no ?deriv(?:ative)?s 4 0
cc-by-sa-4.0 attribution COMMONS share ?alike (?:LICENSE )?4 0
cc-by-sa-3.0 attribution COMMONS share ?alike (?:LICENSE )?3 0
cc-by-4.0 attribution COMMONS (?:LICENSE )?4 0
cc-by-3.0 attribution COMMONS (?:LICENSE )?3 0
cc0-1.0 cc0 cc0 1 0(?: universal)?(?: public domain dedication)?
"""

# License text excerpts and license URLs.
_LICENSE_TEXT_RULES = """
mit hereby permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0 hereby permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1 hereby permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode hereby hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data files
isc fee permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee
hpnd fee permission to use copy modify and distribute this software and its documentation for any purpose and without fee
postgresql fee for any purpose without fee and without a written agreement is hereby granted
bsd redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause endorse be used to endorse or promote products derived from this software without specific prior written
bsd-4-clause advertising all advertising materials mentioning features or use of this software must display
apache-2.0 asf licensed to the apache software foundation asf under one or more contributor license agreements
zlib misrepresented the origin of this software must not be misrepresented you must not claim that you wrote
unlicense unencumbered this is free and unencumbered software released into the public domain
json evil the software shall be used for good not evil
beerware beer you think this stuff is worth it you can buy me a beer in return
blessing disclaims the author disclaims copyright to this source code in place of a legal notice here is a blessing
mpl-2.0 mpl if a copy of the mpl was not distributed with this file
artistic-1.0-perl perl under the same terms as (?:the )?perl (?:5 )?(?:programming language system )?itself
cc0-1.0 waived has waived all copyright and related or neighbou?ring rights
fsfap royalty copying and distribution of this file with or without modification are permitted in any medium without royalty
fsful unlimited the free software foundation gives unlimited permission to copy (?:and or )?distribute
apache-2.0 org apache org licenses license 2 0
mit opensource opensource org licenses? mit
isc opensource opensource org licenses? isc
gpl org gnu org (?:licenses|copyleft) (?:old licenses )?gpl
lgpl org gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
agpl org gnu org licenses agpl
gfdl org gnu org (?:licenses|copyleft) fdl
bsl-1.0 boost boost org license 1 0 txt
odbl opendatacommons opendatacommons org licenses odbl
odc-by opendatacommons opendatacommons org licenses by
cc-by-nc-nd creativecommons creativecommons org licenses by nc nd
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa
cc-by-nc creativecommons creativecommons org licenses by nc
cc-by-nd creativecommons creativecommons org licenses by nd
cc-by-sa creativecommons creativecommons org licenses by sa
cc-by creativecommons creativecommons org licenses by
cc0-1.0 creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org publicdomain mark
"""

# License names without a version.
_LICENSE_NAME_RULES = """
mit mit mit license
apache apache apache license
gpl general general public license
mit mit mit (?:licence|licen[cs]ed|style LICENSE|x11 LICENSE)
mit mit (?:LICENSE|licen[cs]ed under|released under) mit
mit expat expat LICENSE
mit lizenz unter der mit lizenz
mit licencia licencia mit
apache apache apache (?:licence|licen[cs]ed|software LICENSE|lizenz)
gpl licence general public licence
gpl gpl (?:gnu gpl|gpl licen[cs]ed?|under (?:the )?gpl)
gpl publique licence publique générale(?: gnu)?
gpl licencia licencia pública general(?: de)?(?: gnu)?
lgpl general (?:gnu )?(?:lesser|library) general public LICENSE
lgpl lgpl (?:gnu )?lgpl
agpl affero (?:gnu )?affero (?:general public LICENSE|gpl)
agpl agpl (?:gnu )?agpl
gfdl documentation gnu free documentation LICENSE
gfdl gfdl gfdl
bsd bsd bsd (?:style |like )?licen[cs]ed?
bsd-2-clause freebsd freebsd LICENSE
bsd-3-clause eclipse eclipse distribution LICENSE
isc isc isc licen[cs]ed?
x11 x11 x11 LICENSE
zlib zlib zlib (?:libpng )?LICENSE
mpl mozilla mozilla public LICENSE
npl netscape netscape public LICENSE
epl eclipse eclipse public LICENSE
cpl common common public LICENSE
cpal attribution common public attribution LICENSE
ipl ibm ibm public LICENSE
cddl distribution common development and distribution LICENSE
eupl european european union public LICENSE
cecill cecill cecill
artistic artistic (?:perl artistic|clarified artistic|under the artistic) LICENSE
afl academic academic free LICENSE
osl software open software LICENSE
ecl educational educational community LICENSE
bsl-1.0 boost boost software LICENSE
ms-pl microsoft microsoft (?:public|permissive) LICENSE
ms-rl microsoft microsoft reciprocal LICENSE
psf python python software foundation LICENSE
psf psf psf LICENSE
php php php LICENSE
ruby ruby ruby (?:s )?LICENSE
postgresql postgresql postgresql LICENSE
openssl openssl openssl LICENSE
openldap openldap openldap public LICENSE
ncsa ncsa (?:university of illinois )?ncsa open source LICENSE
upl permissive universal permissive LICENSE
w3c w3c w3c (?:software|document) (?:and document )?(?:notice and )?LICENSE
unicode unicode unicode (?:inc )?LICENSE
vim vim vim LICENSE
qpl q q public LICENSE
sleepycat sleepycat sleepycat (?:public )?LICENSE
nasa nasa nasa open source agreement
blueoak oak blue oak model LICENSE
hippocratic hippocratic hippocratic LICENSE
lppl latex latex project public LICENSE
zpl zope zope public LICENSE
apsl apple apple public source LICENSE
ofl font (?:sil )?open font LICENSE
ubuntu-font ubuntu ubuntu font LICENSE
unlicense unlicense (?:the unlicense|unlicense org)
wtfpl wtfpl wtfpl
beerware beerware beerware
sspl server server side public LICENSE
busl business business source LICENSE
elastic elastic elastic LICENSE
fsl functional functional source LICENSE
openrail openrail (?:creativeml |bigscience )?openrail(?: m)?
odbl database open database LICENSE
odbl odbl odbl
odc-by commons open data commons attribution LICENSE
pddl dedication public domain dedication (?:and )?LICENSE
ogl government open government LICENSE
etalab ouverte licence ouverte
dl-de datenlizenz datenlizenz deutschland
free-art art (?:free art LICENSE|licence art libre)
cc-by-nc-nd cc cc by nc nd
cc-by-nc-sa cc cc by nc sa
cc-by-nc cc cc by nc
cc-by-nd cc cc by nd
cc-by-sa cc cc by sa
cc-by cc cc by LICENSE
cc-by-nc-nd attribution COMMONS non ?commercial no ?deriv(?:s|atives?)
cc-by-nc-sa attribution COMMONS non ?commercial share ?alike
cc-by-nc attribution COMMONS non ?commercial
cc-by-nd attribution COMMONS no ?deriv(?:s|atives?)
cc-by-sa attribution COMMONS share ?alike
cc-by attribution COMMONS
cc-by-sa namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-nc namensnennung namensnennung nicht ?kommerziell
cc-by-sa compartirigual (?:atribución|reconocimiento) compartirigual
cc-by-nc nocomercial (?:atribución|reconocimiento) nocomercial
cc-by-sa partage (?:creative commons )?attribution partage dans les mêmes conditions
cc0-1.0 cc0 cc0
cc0-1.0 commons creative commons zero
"""

# Phrases that suggest terms of use without naming a specific license.
_HINT_RULES = """
creative-commons commons (?:creative commons (?:LICENSE|lizenz)|(?:licence|licencia) creative commons)
public-domain domain (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain domain this (?:work|file|code|image|text) is in the public domain
all-rights-reserved reserved all rights reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved droits tous droits réservés
all-rights-reserved derechos todos los derechos reservados
proprietary proprietary (?:proprietary and confidential|confidential and proprietary)
proprietary prohibited unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}is (?:strictly )?prohibited
proprietary reproduced no part of this (?:publication|book|document|work) may be reproduced
eula agreement end user LICENSE agreement
non-commercial only for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only only for (?:academic |non ?commercial )?research (?:use|purposes) only
no-training used (?:may|must|shall) not be used (?:to train|for training) (?:any )?(?:ai|machine learning|language models?)
"""

_CONFIDENCE_TIERS = (
    (_QUALIFIED_RULES, 0.98),
    (_VERSIONED_RULES, 0.95),
    (_LICENSE_TEXT_RULES, 0.9),
    (_LICENSE_NAME_RULES, 0.75),
    (_HINT_RULES, 0.4),
)


class Rule(NamedTuple):
    """A license detection rule. ``confidence`` rates the label's reliability and sets priority when matches overlap."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def _parse_rule(line: str, confidence: float) -> Rule:
    label, keyword, pattern = line.split(" ", 2)
    for macro, expansion in _MACROS.items():
        pattern = pattern.replace(macro, expansion)
    return Rule(label, keyword, pattern, confidence)


RULES = tuple(
    _parse_rule(line, confidence)
    for table, confidence in _CONFIDENCE_TIERS
    for line in table.strip().splitlines()
)
