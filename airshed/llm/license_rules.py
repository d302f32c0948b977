"""License detection rules, in evaluation order.

Each line has a label, a keyword and a regular expression. The regex is matched against normalized
text (lowercase words separated by single spaces), so "CC BY-NC 4.0" becomes `cc by nc 4 0`. The
keyword is a word that every match must contain. Three macros keep the patterns readable: `LICENSE`
matches either spelling, `V` an optional "version" or "v" before a number, and `GAP` up to eight
words.
"""

from __future__ import annotations

from typing import NamedTuple

PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "V": "(version |ver |v ?)?",
    " GAP": "( [^ ]+){0,8}?",
}

# A match with this label identifies no license and suppresses the matches it overlaps.
NO_LICENSE = "none"


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    # Confidence that a matching text is covered by this license.
    confidence: float


# Machine-readable SPDX tags.
_SPDX_TAG_RULES = """
mit              spdx  spdx license identifier mit
mit-0            spdx  spdx license identifier mit 0
apache-2.0       spdx  spdx license identifier apache 2 0
gpl-2.0          spdx  spdx license identifier gpl 2 0( only| or later)?
gpl-3.0          spdx  spdx license identifier gpl 3 0( only| or later)?
lgpl-2.1         spdx  spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0         spdx  spdx license identifier lgpl 3 0( only| or later)?
agpl-3.0         spdx  spdx license identifier agpl 3 0( only| or later)?
bsd-2-clause     spdx  spdx license identifier bsd 2 clause
bsd-3-clause     spdx  spdx license identifier bsd 3 clause
mpl-2.0          spdx  spdx license identifier mpl 2 0
epl-2.0          spdx  spdx license identifier epl 2 0
isc              spdx  spdx license identifier isc
zlib             spdx  spdx license identifier zlib
bsl-1.0          spdx  spdx license identifier bsl 1 0
unlicense        spdx  spdx license identifier unlicense
cc0-1.0          spdx  spdx license identifier cc0 1 0
"""

# Negations, and false positives that contain a license name.
_NEGATION_RULES = """
none  not       not (licen[sc]ed|released|distributed|available) under GAP LICENSE
none  longer    no longer (licen[sc]ed|released|distributed|available) under GAP LICENSE
none  covered   not covered by GAP LICENSE
none  domain    not (yet )?in the public domain
none  domain    public domain (name|names|registry|controller)
none  incompatible  incompatible with the( gnu)? (gpl|general public LICENSE)
"""

# Phrases from license texts and their standard notices.
_LICENSE_TEXT_RULES = """
mit           hereby        permission is hereby granted free of charge to any person obtaining a copy of this
mit           substantial   this permission notice GAP shall be included in all copies or substantial portions
x11           consortium    name of the x consortium shall not be used in advertising
ncsa          deal          to deal with the software without restriction
isc           fee           and( or)? distribute this software for any purpose with or without fee is hereby granted
hpnd          supporting    copyright notice and this permission notice appear in supporting documentation
postgresql    agreement     for any purpose without fee and without a written agreement is hereby granted
bsd           binary        redistribution and use in source and binary forms with or without modification
bsd           retain        redistributions of source code must retain the above copyright notice
bsd-3-clause  endorse       be used to endorse or promote products derived from this software
bsd-4-clause  advertising   all advertising materials mentioning features or use of this software
apache-2.0    compliance    you may not use this file except in compliance with the LICENSE you may obtain
apache-2.0    asf           licensed to the apache software foundation asf under one or more contributor
apache-2.0    reproduction  terms and conditions for use reproduction and distribution
apache-1.1    apache        includes software developed by the apache software foundation
gpl           redistribute  redistribute it and or modify it under the terms of the gnu general public LICENSE
gpl           received      should have received a copy of the gnu general public LICENSE
gpl-2.0       either        gnu general public LICENSE as published by the free software foundation either version 2
gpl-3.0       either        gnu general public LICENSE as published by the free software foundation either version 3
gpl-3.0       copyleft      is a free copyleft LICENSE for software and other kinds of works
lgpl          received      should have received a copy of the gnu (lesser|library) general public LICENSE
lgpl-2.1      either        lesser general public LICENSE as published by GAP either version 2 1
lgpl-3.0      either        lesser general public LICENSE as published by GAP either version 3
agpl          affero        should have received a copy of the gnu affero general public LICENSE
agpl-3.0      affero        affero general public LICENSE as published by GAP either version 3
agpl-3.0      cooperation   ensure cooperation with the community in the case of network server software
gfdl          invariant     with no invariant sections( with)? no front cover texts
gfdl          granted       permission is granted to copy distribute and or modify this document
mpl-2.0       mozilla       this source code form is subject to the terms of the mozilla public LICENSE
mpl-2.0       mpl           if a copy of the mpl was not distributed with this file
mpl-1.1       mozilla       contents of this file are subject to the mozilla public LICENSE version 1 1
epl           accompanying  accompanying materials are made available under the terms of the eclipse
cddl          cddl          include this cddl header in each file
eupl          eupl          approved by the european commission subsequent versions of the eupl
zlib          misrepresented  the origin of this software must not be misrepresented
zlib          plainly       altered source versions must be plainly marked as such
bsl-1.0       organization  to any person or organization obtaining a copy of the software and accompanying
unlicense     unencumbered  free and unencumbered software released into the public domain
cc0-1.0       waived        waived all copyright and related or neighbou?ring rights
cc0-1.0       dedicated     dedicated all copyright and related and neighbou?ring rights GAP public domain
ofl-1.1       font          to any person obtaining a copy of the font software
artistic      perl          under the same terms as perl itself
artistic      semblance     maintains some semblance of artistic control over the development
python-2.0    psf           this LICENSE agreement is between the python software foundation psf
php-3.01      php           this source file is subject to version 3 01 of the php LICENSE
ruby          ruby          under the same terms as ruby( itself)?
openssl       openssl       developed by the openssl project for use in the openssl toolkit
json          evil          the software shall be used for good not evil
beerware      beer          you think this stuff is worth it you can buy me a beer in return
blessing      blessing      in place of a legal notice here is a blessing
fsfap         royalty       are permitted in any medium without royalty provided the copyright notice
ms-pl         governs       this LICENSE governs use of the accompanying software if you use the software
unicode       unicode       obtaining a copy of the unicode data files
ogl-uk        sector        contains public sector information licensed under the open government LICENSE
cc-by         unrestricted  permits unrestricted use distribution and reproduction in any medium provided
cc-by-nc      permits       permits( unrestricted| any)? non ?commercial (re ?)?use distribution and reproduction
proprietary   prohibited    unauthori[sz]ed (copying|reproduction|distribution) GAP is( strictly)? prohibited
proprietary   reproduced    no part of this (book|publication|work|document|website) may be reproduced
proprietary   rewritten     may not be published broadcast rewritten or redistributed
proprietary   written       not be (copied|reproduced|distributed) GAP without( the)?( prior| express)* written (permission|consent)
no-ai-training  train       (may|must|shall) not be used to train GAP (ai|artificial intelligence|machine learning)
no-ai-training  mining      rights (are )?reserved including (those )?for text and data mining
"""

# License URLs.
_URL_RULES = """
mit           opensource       opensource org licenses? mit
isc           opensource       opensource org licenses? isc
bsd-2-clause  opensource       opensource org licenses? bsd 2 clause
bsd-3-clause  opensource       opensource org licenses? bsd 3 clause
apache-2.0    apache           apache org licenses license 2 0
gpl-2.0       gnu              gnu org licenses( old licenses)? gpl 2 0
gpl-3.0       gnu              gnu org licenses gpl 3 0
gpl           gnu              gnu org (licenses|copyleft) gpl
lgpl          gnu              gnu org (licenses( old licenses)? lgpl|copyleft lesser)
agpl          gnu              gnu org licenses agpl
gfdl          gnu              gnu org (licenses|copyleft) fdl
mpl-2.0       mozilla          mozilla org( en us)? mpl 2 0
epl-1.0       eclipse          eclipse org legal epl v10
epl-2.0       eclipse          eclipse org legal epl (2 0|v20)
bsl-1.0       boost            boost org license 1 0 txt
unlicense     unlicense        unlicense org
wtfpl         wtfpl            wtfpl net
ofl-1.1       sil              scripts sil org ofl
lppl          lppl             latex project org lppl
odbl-1.0      opendatacommons  opendatacommons org licenses odbl
odc-by-1.0    opendatacommons  opendatacommons org licenses by
pddl-1.0      opendatacommons  opendatacommons org licenses pddl
cc0-1.0       creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org publicdomain mark
cc-by         creativecommons  creativecommons org licenses by
cc-by-sa      creativecommons  creativecommons org licenses by sa
cc-by-nd      creativecommons  creativecommons org licenses by nd
cc-by-nc      creativecommons  creativecommons org licenses by nc
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd   creativecommons  creativecommons org licenses by nc nd
"""

# License names that specify a version or variant.
_VERSIONED_NAME_RULES = """
mit-0         attribution  mit no attribution( LICENSE)?
apache-1.1    apache       apache( software)? LICENSE V1 1
apache-2.0    apache       apache( software)? LICENSE V2( 0)?
apache-2.0    apache       apache V2( 0)? LICENSE
gpl-1.0       general      general public LICENSE V1( 0)?
gpl-2.0       general      general public LICENSE( gpl)? V2( 0)?
gpl-3.0       general      general public LICENSE( gpl)? V3( 0)?
gpl-2.0       general      version 2 of the gnu general public LICENSE
gpl-3.0       general      version 3 of the gnu general public LICENSE
gpl-2.0       gpl          gpl V2( 0)?
gpl-3.0       gpl          gpl V3( 0)?
gpl-2.0       gplv2        gplv2
gpl-3.0       gplv3        gplv3
lgpl-2.0      library      library general public LICENSE V2( 0)?
lgpl-2.1      lesser       lesser general public LICENSE( lgpl)? V2( 1)?
lgpl-3.0      lesser       lesser general public LICENSE( lgpl)? V3( 0)?
lgpl-2.1      lgpl         lgpl V2 1
lgpl-3.0      lgpl         lgpl V3( 0)?
lgpl-2.1      lgplv2       lgplv2 1
lgpl-3.0      lgplv3       lgplv3
agpl-3.0      affero       affero general public LICENSE( agpl)? V3( 0)?
agpl-3.0      agpl         agpl V3( 0)?
agpl-3.0      agplv3       agplv3
gfdl-1.2      documentation  free documentation LICENSE V1 2
gfdl-1.3      documentation  free documentation LICENSE V1 3
0bsd          bsd          (zero clause bsd|bsd zero clause)( LICENSE)?
bsd-2-clause  bsd          (bsd (2|two) clause|(2|two) clause bsd)( LICENSE)?
bsd-2-clause  simplified   simplified bsd LICENSE
bsd-2-clause  freebsd      freebsd LICENSE
bsd-3-clause  bsd          (bsd (3|three) clause|(3|three) clause bsd)( LICENSE)?
bsd-3-clause  bsd          (new|modified|revised) bsd LICENSE
bsd-4-clause  bsd          (bsd (4|four) clause|(4|four) clause bsd|original bsd) LICENSE
mpl-1.1       mozilla      mozilla public LICENSE V1 1
mpl-2.0       mozilla      mozilla public LICENSE V2( 0)?
mpl-2.0       mpl          mpl V2 0
epl-1.0       eclipse      eclipse public LICENSE V1( 0)?
epl-2.0       eclipse      eclipse public LICENSE V2( 0)?
cddl-1.0      cddl         cddl V1 0
cddl-1.1      cddl         cddl V1 1
eupl-1.1      eupl         eupl V1 1
eupl-1.2      eupl         eupl V1 2
artistic-1.0  artistic     artistic LICENSE V1 0
artistic-2.0  artistic     artistic LICENSE V2( 0)?
afl-3.0       academic     academic free LICENSE( afl)? V3 0
osl-3.0       open         open software LICENSE( osl)? V3 0
ecl-2.0       educational  educational community LICENSE V2 0
apsl-2.0      apple        apple public source LICENSE V2 0
zpl-2.1       zope         zope public LICENSE( zpl)? V2 1
cecill-b      cecill       cecill b
cecill-c      cecill       cecill c
cecill-2.1    cecill       cecill V2 1
mulanpsl-2.0  mulan        mulan (psl|permissive software LICENSE) V2
elastic-2.0   elastic      elastic LICENSE V2( 0)?
busl-1.1      business     business source LICENSE V1 1
cc0-1.0       cc0          cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0       commons      creative commons zero
cc-by         cc           cc by ([1-4] [05]|LICENSE)
cc-by-sa      cc           cc by sa( [1-4] [05])?
cc-by-nd      cc           cc by nd( [1-4] [05])?
cc-by-nc      cc           cc by nc( [1-4] [05])?
cc-by-nc-sa   cc           cc by nc sa( [1-4] [05])?
cc-by-nc-nd   cc           cc by nc nd( [1-4] [05])?
cc-by         commons      creative commons attribution
cc-by-sa      commons      creative commons attribution share ?alike
cc-by-nd      commons      creative commons attribution no ?deriv(s|atives|ative works)
cc-by-nc      commons      creative commons attribution non ?commercial
cc-by-nc-sa   commons      creative commons attribution non ?commercial share ?alike
cc-by-nc-nd   commons      creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by         namensnennung  creative commons( lizenz)? namensnennung
cc-by-sa      namensnennung  creative commons( lizenz)? namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      namensnennung  creative commons( lizenz)? namensnennung nicht ?kommerziell
cc-by-sa      partage      creative commons (attribution|paternité) partage dans les mêmes conditions
cc-by-nc      commerciale  creative commons (attribution|paternité) pas d( |’)utilisation commerciale
cc-by         commons      creative commons (atribución|reconocimiento)
cc-by-sa      commons      creative commons (atribución|reconocimiento) compartir ?igual
cc-by-nc      commons      creative commons (atribución|reconocimiento) no ?comercial
cdla-permissive  permissive  community data LICENSE agreement permissive
cdla-sharing  sharing      community data LICENSE agreement sharing
"""

# License names without a version.
_NAME_RULES = """
mit           licence       mit licence
mit           licensed      mit licensed
mit           expat         (mit )?expat LICENSE
mit           lizenz        unter der mit lizenz
mit           licence       sous( la)? licence mit
mit           licencia      licencia mit
x11           x11           (mit )?x11 LICENSE
isc           isc           isc LICENSE
bsd           bsd           bsd( style| like)? LICENSE
apache        apache        apache (software LICENSE|licence|lizenz)
apache        apache        (licence|licencia) apache
gpl           licence       general public licence
gpl           gpl           (gnu gpl|gpl LICENSE|under the gpl)
gpl           générale      licence publique générale( gnu)?
gpl           pública       licencia pública general( de)? gnu
lgpl          general       (lesser|library) general public LICENSE
lgpl          lgpl          (gnu lgpl|lgpl LICENSE|under the lgpl)
agpl          affero        affero (general public LICENSE|gpl)
agpl          agpl          (gnu agpl|agpl LICENSE|under the agpl)
gfdl          documentation  gnu free documentation LICENSE
mpl           mozilla       mozilla public LICENSE
npl           netscape      netscape public LICENSE
epl           eclipse       eclipse public LICENSE
edl           eclipse       eclipse distribution LICENSE
cpl           common        common public LICENSE
cpal          attribution   common public attribution LICENSE
cddl          development   common development and distribution LICENSE
ipl           ibm           ibm public LICENSE
eupl          european      european union public LICENSE
ms-pl         microsoft     microsoft public LICENSE
ms-rl         microsoft     microsoft reciprocal LICENSE
bsl-1.0       boost         boost software LICENSE
zlib          zlib          zlib( libpng)? LICENSE
ncsa          ncsa          (university of illinois )?ncsa open source LICENSE
artistic      perl          perl artistic LICENSE
python-2.0    python        python software foundation LICENSE
php           php           php LICENSE
postgresql    postgresql    postgresql LICENSE
openssl       openssl       openssl LICENSE
oldap         openldap      openldap public LICENSE
sleepycat     sleepycat     sleepycat( public)? LICENSE
upl-1.0       permissive    universal permissive LICENSE
blueoak-1.0   oak           blue oak model LICENSE
w3c           w3c           w3c (software|document)( and document)?( notice and)? LICENSE
lppl          latex         latex project public LICENSE
ofl           font          (sil )?open font LICENSE
wtfpl         wtfpl         wtfpl
unlicense     unlicense     the unlicense
beerware      beerware      beerware( LICENSE)?
sspl          server        server side public LICENSE
polyform      polyform      polyform (noncommercial|small business|shield|strict|perimeter)
commons-clause  commons     commons clause( LICENSE condition)?
hippocratic   hippocratic   hippocratic LICENSE
openrail      openrail      (creativeml |bigscience )?openrail( m)?
odbl-1.0      database      open database LICENSE
odc-by-1.0    commons       open data commons attribution LICENSE
pddl-1.0      dedication    public domain dedication and LICENSE
ogl           government    open government LICENSE
etalab        ouverte       licence ouverte( etalab)?
dl-de         datenlizenz   datenlizenz deutschland
fal           art           (free art LICENSE|licence art libre)
creative-commons  commons   (creative commons (LICENSE|lizenz)|(licence|licencia) creative commons)
proprietary   agreement     end user LICENSE agreement
"""

# Rights statements that do not name a license.
_STATEMENT_RULES = """
all-rights-reserved  reserved      all rights reserved
all-rights-reserved  vorbehalten   alle rechte vorbehalten
all-rights-reserved  réservés      tous droits réservés
all-rights-reserved  reservados    (todos los derechos reservados|reservados todos los derechos)
all-rights-reserved  reservados    todos os direitos reservados
all-rights-reserved  riservati     tutti i diritti( sono)? riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
creative-commons     reserved      some rights reserved
proprietary          confidential  (proprietary and confidential|confidential and proprietary)
non-commercial       only          for (personal( and)? )?non ?commercial (use|purposes) only
research-only        only          for (academic|research|educational) (use|purposes) only
public-domain        domain        (released|placed|dedicated) (in|into|to) the public domain
public-domain        domain        this (work|file|code|software|text|image) is in the public domain
public-domain        gemeinfrei    (werk|text|datei) ist gemeinfrei
"""

# The three basic license names. Reports count every occurrence of these.
BASE_RULES = (
    LicenseRule("mit", "license", "mit license", 2, 0.6),
    LicenseRule("apache", "apache", "apache license", 2, 0.6),
    LicenseRule("gpl", "license", "general public license", 2, 0.6),
)


def _rules(table: str, priority: int, confidence: float) -> list[LicenseRule]:
    for macro, expansion in PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = table.strip().splitlines()
    return [
        LicenseRule(*line.split(maxsplit=2), priority, confidence) for line in lines
    ]


RULES = (
    *_rules(_SPDX_TAG_RULES, 5, 1.0),
    *_rules(_NEGATION_RULES, 4, 0.0),
    *_rules(_LICENSE_TEXT_RULES, 3, 0.95),
    *_rules(_URL_RULES, 3, 0.85),
    *_rules(_VERSIONED_NAME_RULES, 3, 0.8),
    *BASE_RULES,
    *_rules(_NAME_RULES, 2, 0.6),
    *_rules(_STATEMENT_RULES, 1, 0.5),
)
