"""Signatures of licences, as text: one rule a line, "label: regular expression".

Rules match lower-case words parted by single spaces, so "GPL-3.0" reads "gpl 3 0". A rule is
tried only where its first word stands, which therefore is a plain word. Earlier rules win over
later ones. Groups begin with how sure a match is, from 0 to 1.
"""

RULES = r"""
= 1.0 identifiers in source files
agpl-3.0: spdx license identifier agpl 3 0( only| or later)?
lgpl-2.0: spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.1: spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0: spdx license identifier lgpl 3 0( only| or later)?
gpl-1.0: spdx license identifier gpl 1 0( only| or later)?
gpl-2.0: spdx license identifier gpl 2 0( only| or later)?( with \S+( \S+){0,4} exception( \d \d)?)?
gpl-3.0: spdx license identifier gpl 3 0( only| or later)?( with \S+( \S+){0,4} exception( \d \d)?)?
apache-1.1: spdx license identifier apache 1 1
apache-2.0: spdx license identifier apache 2 0( with llvm exception)?
mit-0: spdx license identifier mit 0
mit: spdx license identifier (mit|x11)
bsd-0-clause: spdx license identifier 0bsd
bsd-2-clause: spdx license identifier bsd 2 clause( patent| views)?
bsd-3-clause: spdx license identifier bsd 3 clause( clear| attribution| lbnl)?
bsd-4-clause: spdx license identifier bsd 4 clause( uc)?
isc: spdx license identifier isc
mpl-1.1: spdx license identifier mpl 1 1
mpl-2.0: spdx license identifier mpl 2 0( no copyleft exception)?
epl-1.0: spdx license identifier epl 1 0
epl-2.0: spdx license identifier epl 2 0
eupl-1.2: spdx license identifier eupl 1 [12]
cddl-1.0: spdx license identifier cddl 1 [01]
artistic-2.0: spdx license identifier artistic 2 0
boost-1.0: spdx license identifier bsl 1 0
business-source-1.1: spdx license identifier busl 1 1
server-side-1.0: spdx license identifier sspl 1 0
unlicense: spdx license identifier unlicense
wtfpl: spdx license identifier wtfpl
zlib: spdx license identifier (zlib|libpng)
postgresql: spdx license identifier postgresql
python-2.0: spdx license identifier (psf|python) 2 0
ofl-1.1: spdx license identifier ofl 1 1( no rfn| rfn)?
gfdl: spdx license identifier gfdl 1 [123]( only| or later)?
odbl-1.0: spdx license identifier odbl 1 0
cc0-1.0: spdx license identifier cc0 1 0
cc-by-nc-nd: spdx license identifier cc by nc nd \d \d
cc-by-nc-sa: spdx license identifier cc by nc sa \d \d
cc-by-nc: spdx license identifier cc by nc \d \d
cc-by-nd: spdx license identifier cc by nd \d \d
cc-by-sa: spdx license identifier cc by sa \d \d
cc-by: spdx license identifier cc by \d \d

= 0.95 sentences that only one licence has
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
x11-advertising: except as contained in this notice the names? of( \S+){1,10} shall not be used in advertising
isc: permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
historical-permission: permission to use copy modify( and)? distribute( and sell)? this software and its documentation for any purpose
bsd-0-clause: permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted the software
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause: redistributions of source code must retain the above copyright notice
bsd-3-clause: neither the names? of( \S+){1,10} (may|nor) be used to endorse or promote products
bsd-3-clause: neither the names? of( \S+){1,10} nor the names of( \S+){1,4} contributors
bsd-4-clause: advertising materials mentioning features or use of this software must display
agpl-3.0: redistribute it and or modify it under the terms of the gnu affero general public license
lgpl: redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
gpl: redistribute it and or modify it under the terms of the gnu general public license
gpl-2.0: gnu general public license as published by the free software foundation( either)? version 2
gpl-3.0: gnu general public license as published by the free software foundation( either)? version 3
lgpl-2.1: gnu lesser general public license as published by the free software foundation( either)? version 2 1
lgpl-3.0: gnu lesser general public license as published by the free software foundation( either)? version 3
lgpl-2.0: gnu library general public license as published by the free software foundation( either)? version 2
agpl-3.0: gnu affero general public license as published by the free software foundation( either)? version 3
gpl: everyone is permitted to copy and distribute verbatim copies of this license document
apache-2.0: licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-2.0: apache org licenses license 2 0
apache-1.1: acknowledgment this product includes software developed by the apache software foundation
mpl-2.0: source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1: contents of this file are subject to the mozilla public license version 1 1
npl-1.1: contents of this file are subject to the netscape public license
epl: accompanying materials are made available under the terms of the eclipse public license
cddl: contents of this file are subject to the terms of the common development and distribution license
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software
zlib: altered source versions must be plainly marked as such and must not be misrepresented
unlicense: free and unencumbered software released into the public domain
wtfpl: do what the fuck you want to public license
beerware: retain this notice you can do whatever you want with this stuff
openssl: openssl toolkit must not be used to endorse or promote products
php-3.01: redistributions of any form whatsoever must retain the following acknowledgment this product includes php
postgresql: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
curl: permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright
icu: permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ofl-1.1: font software is licensed under the sil open font license
artistic: package may be redistributed and modified under the same terms as perl
perl: redistribute it and or modify it under the same terms as perl itself
cc0-1.0: person who associated a work with this deed has dedicated the work to the public domain
gfdl: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
server-side-1.0: making the functionality of the program or modified version available to third parties as a service
business-source-1.1: licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use
commons-clause: grant of rights under the license will not include and the license does not grant to you the right to sell the software
json: software shall be used for good not evil

= 0.9 notices that name a licence and its version
agpl-3.0: gnu affero general public license (version |v )?v?3( 0)?
lgpl-2.0: gnu library general public license (version |v )?v?2( 0)?
lgpl-2.1: gnu lesser general public license (version |v )?v?2 1
lgpl-3.0: gnu lesser general public license (version |v )?v?3( 0)?
gpl-1.0: gnu general public license (version |v )?v?1( 0)?
gpl-2.0: gnu general public license (version |v )?v?2( 0)?
gpl-3.0: gnu general public license (version |v )?v?3( 0)?
gfdl-1.1: gnu free documentation license (version |v )?v?1 1
gfdl-1.2: gnu free documentation license (version |v )?v?1 2
gfdl-1.3: gnu free documentation license (version |v )?v?1 3
agpl-3.0: gnu agpl v?3( 0)?
lgpl-2.1: gnu lgpl v?2 1
lgpl-3.0: gnu lgpl v?3( 0)?
gpl-2.0: gnu gpl (version )?v?2( 0)?
gpl-3.0: gnu gpl (version )?v?3( 0)?
agpl-3.0: agpl (version )?v?3( 0)?( only| or later)?
agpl-3.0: agplv3
lgpl-2.1: lgpl (version )?v?2 1( only| or later)?
lgpl-2.1: lgplv2 1
lgpl-3.0: lgpl (version )?v?3( 0)?( only| or later)?
lgpl-3.0: lgplv3
gpl-2.0: gpl (version )?v?2( 0)?( only| or later)?
gpl-2.0: gplv2
gpl-3.0: gpl (version )?v?3( 0)?( only| or later)?
gpl-3.0: gplv3
apache-1.0: apache (software )?license (version |v )?v?1 0
apache-1.1: apache (software )?license (version |v )?v?1 1
apache-2.0: apache (software |public )?licen[cs]e (version |v )?v?2( 0)?
apache-2.0: apache 2 0 licen[cs]e
apache-2.0: apache 2 licen[cs]e
apache-2.0: apache 2 0
mpl-1.0: mozilla public license (version |v )?v?1 0
mpl-1.1: mozilla public license (version |v )?v?1 1
mpl-2.0: mozilla public license (version |v )?v?2( 0)?
mpl-2.0: mpl v?2( 0)?
mpl-1.1: mpl v?1 1
epl-1.0: eclipse public license (version |v )?v?1( 0)?
epl-2.0: eclipse public license (version |v )?v?2( 0)?
edl-1.0: eclipse distribution license (version |v )?v?1( 0)?
eupl-1.1: european union public licen[cs]e (version |v )?v?1 1
eupl-1.2: european union public licen[cs]e (version |v )?v?1 2
cddl-1.0: common development and distribution license (version |v )?v?1 0
cddl-1.1: common development and distribution license (version |v )?v?1 1
cpl-1.0: common public license (version |v )?v?1( 0)?
artistic-1.0: artistic license (version |v )?v?1( 0)?
artistic-2.0: artistic license (version |v )?v?2( 0)?
boost-1.0: boost software license (version |v )?v?1( 0)?
bsd-0-clause: bsd (0|zero) clause( licen[cs]e)?
bsd-2-clause: bsd (2|two) clause( licen[cs]e)?
bsd-3-clause: bsd (3|three) clause( licen[cs]e)?
bsd-4-clause: bsd (4|four) clause( licen[cs]e)?
bsd-2-clause: simplified bsd licen[cs]e
bsd-2-clause: freebsd licen[cs]e
bsd-3-clause: modified bsd licen[cs]e
bsd-3-clause: revised bsd licen[cs]e
bsd-4-clause: original bsd licen[cs]e
ofl-1.1: sil open font license (version |v )?v?1 1
odbl-1.0: open database license (version |v )?v?1( 0)?
odc-by-1.0: open data commons attribution license( v?1 0)?
pddl-1.0: open data commons public domain dedication( and license)?( v?1 0)?
server-side-1.0: server side public license( (version |v )?v?1)?
business-source-1.1: business source license (version |v )?v?1 1
elastic-2.0: elastic license (version |v )?v?2( 0)?
python-2.0: python software foundation license (version |v )?v?2
academic-free-3.0: academic free license (version |v )?v?3( 0)?
open-software-3.0: open software license (version |v )?v?3( 0)?
upl-1.0: universal permissive license (version |v )?v?1 0
cecill-2.1: cecill (free software license agreement )?v?2( [01])?
mulan-2: mulan permissive software license (version |v )?v?2
openrail-m: creativeml open rail m( license)?
openrail-m: bigscience (open )?rail( license)?( v?1 0)?
llama-community: llama [23]( \d)? community license( agreement)?
cc0-1.0: cc0 1 0( universal)?
cc0-1.0: creative commons zero( v?1 0)?
cc0-1.0: creative commons cc0( 1 0)?
cc-pdm-1.0: creative commons public domain mark( 1 0)?
cc-by-nc-nd: cc by nc nd( \d \d)?
cc-by-nc-sa: cc by nc sa( \d \d)?
cc-by-nc: cc by nc( \d \d)?
cc-by-nd: cc by nd( \d \d)?
cc-by-sa: cc by sa( \d \d)?
cc-by: cc by \d \d
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( \d \d)?
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike( \d \d)?
cc-by-nc: creative commons attribution non ?commercial( \d \d)?
cc-by-nd: creative commons attribution no ?deriv(ative)?s?( works)?( \d \d)?
cc-by-sa: creative commons attribution share ?alike( \d \d)?
cc-by: creative commons attribution( \d \d)?
cc-by-nc-nd: creativecommons org licenses by nc nd( \d \d)?
cc-by-nc-sa: creativecommons org licenses by nc sa( \d \d)?
cc-by-nc: creativecommons org licenses by nc( \d \d)?
cc-by-nd: creativecommons org licenses by nd( \d \d)?
cc-by-sa: creativecommons org licenses by sa( \d \d)?
cc-by: creativecommons org licenses by( \d \d)?
cc0-1.0: creativecommons org publicdomain zero( 1 0)?
cc-pdm-1.0: creativecommons org publicdomain mark( 1 0)?

= 0.7 names alone
agpl: gnu affero general public license
lgpl: gnu (lesser|library) general public license
gpl: gnu general public licen[cs]e
gfdl: gnu free documentation license
gpl: gnu gpl
lgpl: gnu lgpl
agpl: gnu agpl
lgpl: lgpl
agpl: agpl
apache: apache (software |public )?licen[cs]e
mit: mit (style |x11 )?licen[cs]ed?
mit: mit expat licen[cs]e
mit: expat licen[cs]e
mit: x11 licen[cs]e
mit-0: mit no attribution( licen[cs]e)?
bsd: bsd (style |like )?licen[cs]ed?
bsd: berkeley software distribution licen[cs]e
isc: isc licen[cs]e
mpl: mozilla public licen[cs]e
epl: eclipse public licen[cs]e
eupl: european union public licen[cs]e
cddl: common development and distribution licen[cs]e
cpl: common public licen[cs]e
artistic: artistic licen[cs]e
boost: boost software licen[cs]e
zlib: zlib (libpng )?licen[cs]e
openssl: openssl licen[cs]e
php: php licen[cs]e
python: python software foundation licen[cs]e
postgresql: postgresql licen[cs]e
vim: vim licen[cs]e
ruby: ruby licen[cs]e
curl: curl licen[cs]e
ncsa: university of illinois ncsa open source licen[cs]e
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
apsl: apple public source licen[cs]e
ibm-pl: ibm public licen[cs]e
sun-industry: sun industry standards source licen[cs]e
qpl: q public licen[cs]e
zope: zope public licen[cs]e
w3c: w3c software (notice and )?licen[cs]e
ofl: sil open font licen[cs]e
odbl: open database licen[cs]e
elastic: elastic licen[cs]e
business-source: business source licen[cs]e
unlicense: unlicense
wtfpl: wtfpl
beerware: beerware licen[cs]e
commons-clause: commons clause licen[cs]e
cc-by: cc by
cc0: cc0
creative-commons: creative commons licen[cs]e
ogl: open government licen[cs]e( v?[123]( 0)?)?
ogl-canada: open government licen[cs]e canada
etalab: etalab (open )?licen[cs]e( 2 0)?
dl-de: datenlizenz deutschland( namensnennung| zero)?( 2 0)?

= 0.5 statements about rights without a named licence
public-domain: public domain dedication
public-domain: dedicated to the public domain
public-domain: released into the public domain
all-rights-reserved: rights reserved no part of this (publication|book|work|document) may be reproduced
no-redistribution: reproduction or redistribution (is|in whole or in part) (strictly )?(prohibited|forbidden)
non-commercial: licensed for non ?commercial use only
non-commercial: free for non ?commercial use
evaluation-only: licensed for evaluation( purposes)? only
proprietary: proprietary and confidential
proprietary: unauthorized copying of this file via any medium is strictly prohibited
proprietary: licensed under (a|the) (proprietary|commercial) licen[cs]e
"""
