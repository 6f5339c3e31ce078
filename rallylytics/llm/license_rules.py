"""Signatures of open licenses: one rule a line, the most telling first.

A line holds the license's label, a word that every match contains, and a regular expression
over normalised text: ASCII letters in lower case, words of letters and digits parted by single
spaces, so that "2.0" reads "2 0". Where matches of two rules overlap, the earlier rule wins.
"""

from __future__ import annotations

from typing import NamedTuple

#: Short phrases that name a license family, whatever stands around them.
PHRASES = """
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     mit     mit license
"""

#: Sentences of license texts and notices.
SENTENCES = r"""
agpl-3.0-or-later  affero  gnu affero general public license as published by the free software foundation either version 3( of the license)? or( at your option)? any later version
agpl-3.0      affero       gnu affero general public license version 3 19 november 2007
agpl-3.0      prominently  if you modify the program your modified version must prominently offer all users
lgpl-2.1-or-later  lesser  gnu lesser general public license as published by the free software foundation either version 2 1( of the license)? or( at your option)? any later version
lgpl-3.0-or-later  lesser  gnu lesser general public license as published by the free software foundation either version 3( of the license)? or( at your option)? any later version
lgpl-2.0-or-later  library gnu library general public license as published by the free software foundation either version 2( of the license)? or( at your option)? any later version
lgpl-3.0      lesser       gnu lesser general public license version 3 29 june 2007
lgpl-2.1      lesser       gnu lesser general public license version 2 1 february 1999
gpl-2.0-or-later  gnu      gnu general public license as published by the free software foundation either version 2( of the license)? or( at your option)? any later version
gpl-3.0-or-later  gnu      gnu general public license as published by the free software foundation either version 3( of the license)? or( at your option)? any later version
gpl-1.0-or-later  gnu      gnu general public license as published by the free software foundation either version 1( of the license)? or( at your option)? any later version
gpl-2.0       gnu          gnu general public license version 2 as published by the free software foundation
gpl-3.0       gnu          gnu general public license version 3 as published by the free software foundation
gpl-2.0       gnu          gnu general public license version 2 june 1991
gpl-3.0       gnu          gnu general public license version 3 29 june 2007
gpl-3.0       arrangement  you may not convey a covered work if you are a party to an arrangement
gpl           warranty     this program is distributed in the hope that it will be useful but without any warranty
gpl           gnu          you should have received a copy of the gnu general public license along with this program
lgpl          gnu          you should have received a copy of the gnu (lesser|library) general public license along with this library
agpl          affero       you should have received a copy of the gnu affero general public license along with this program
gfdl-1.3      documentation  permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3
gfdl-1.2      documentation  permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2
gfdl          documentation  permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
apache-2.0    apache       licensed under the apache license version 2 0( the license)?
apache-2.0    apache       apache license version 2 0 january 2004
apache-2.0    unless       unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-1.1    apache       this product includes software developed by the apache software foundation
mit           hereby       permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit           furnished    and to permit persons to whom the software is furnished to do so
mit-0         sell         use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided as is
x11           consortium   except as contained in this notice the name of the x consortium shall not be used in advertising
isc           purpose      permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd          purpose      permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd          purpose      permission to use copy modify and distribute this software and its documentation for any purpose( and)? without fee is hereby granted
bsd-4-clause  advertising  all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause  endorse      neither the names? of .{1,80}? nor the names of (its|their) contributors may be used to endorse or promote products derived from this software
bsd           redistribution  redistribution and use in source and binary forms with or without modification are permitted
mpl-2.0       mozilla      this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1       mozilla      the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0       mozilla      the contents of this file are subject to the mozilla public license version 1 0
epl-2.0       eclipse      this program and the accompanying materials are made available under the terms of the eclipse public license (v )?2 0
epl-1.0       eclipse      this program and the accompanying materials are made available under the terms of the eclipse public license (v )?1 0
cddl-1.0      distribution  subject to the terms of the common development and distribution license( the license)?
zlib          altered      altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0       boost        distributed under the boost software license version 1 0
bsl-1.0       boost        boost software license version 1 0 august 17th 2003
unlicense     unencumbered  this is free and unencumbered software released into the public domain
wtfpl         fuck         you just do what the fuck you want to
python-2.0    python       python software foundation license version 2
artistic-2.0  artistic     the artistic license 2 0
ms-pl         microsoft    microsoft public license ms pl
ms-rl         microsoft    microsoft reciprocal license ms rl
ofl-1.1       font         this font software is licensed under the sil open font license version 1 1
postgresql    university   in no event shall the university of california be liable to any party for direct indirect special
ncsa          illinois     university of illinois ncsa open source license
openssl       openssl      this product includes software developed by the openssl project for use in the openssl toolkit
json          evil         the software shall be used for good not evil
beerware      beer         you can buy me a beer in return
cc0-1.0       waives       affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0-1.0       waived       to the extent possible under law .{1,80}? has waived all copyright and related or neighboring rights
odbl-1.0      database     this .{1,60}? is made available under the open database license
"""

#: Names with a version, as in "released under ...".
VERSIONED_NAMES = r"""
agpl-3.0      affero       gnu affero general public license( agpl)?( as)?( version| v)? v?3( 0)?
lgpl-3.0      lesser       gnu lesser general public license( lgpl)?( version| v)? v?3( 0)?
lgpl-2.1      lesser       gnu lesser general public license( lgpl)?( version| v)? v?2 1
lgpl-2.0      library      gnu library general public license( lgpl)?( version| v)? v?2( 0)?
gpl-3.0       gnu          gnu general public license( gpl)?( version| v)? v?3( 0)?
gpl-2.0       gnu          gnu general public license( gpl)?( version| v)? v?2( 0)?
gpl-1.0       gnu          gnu general public license( gpl)?( version| v)? v?1( 0)?
gfdl-1.3      documentation  gnu free documentation license( version| v)? v?1 3
gfdl-1.2      documentation  gnu free documentation license( version| v)? v?1 2
gfdl-1.1      documentation  gnu free documentation license( version| v)? v?1 1
apache-2.0    apache       apache license( version| v)? v?2( 0)?
apache-1.1    apache       apache( software)? license( version| v)? v?1 1
apache-1.0    apache       apache( software)? license( version| v)? v?1 0
mpl-2.0       mozilla      mozilla public license( mpl)?( version| v)? v?2( 0)?
mpl-1.1       mozilla      mozilla public license( mpl)?( version| v)? v?1 1
mpl-1.0       mozilla      mozilla public license( mpl)?( version| v)? v?1 0
epl-2.0       eclipse      eclipse public license( epl)?( version| v)? v?2( 0)?
epl-1.0       eclipse      eclipse public license( epl)?( version| v)? v?1( 0)?
eupl-1.2      union        european union public licen[cs]e( eupl)?( version| v)? v?1 2
eupl-1.1      union        european union public licen[cs]e( eupl)?( version| v)? v?1 1
cddl-1.1      distribution  common development and distribution license( cddl)?( version| v)? v?1 1
cddl-1.0      distribution  common development and distribution license( cddl)?( version| v)? v?1 0
cpl-1.0       common       common public license( cpl)?( version| v)? v?1 0
osl-3.0       open         open software license( osl)?( version| v)? v?3 0
afl-3.0       academic     academic free license( afl)?( version| v)? v?3 0
artistic-2.0  artistic     artistic license( version| v)? v?2 0
artistic-1.0  artistic     artistic license( version| v)? v?1 0
bsl-1.0       boost        boost software license( version)?( 1 0)?
ofl-1.1       font         sil open font license( version| v)?( 1 1)?
bsd-4-clause  clause       (bsd (4|four) clause|(4|four) clause bsd)( license)?
bsd-3-clause  clause       (bsd (3|three) clause|(3|three) clause bsd)( license)?
bsd-2-clause  clause       (bsd (2|two) clause|(2|two) clause bsd)( license)?
bsd-3-clause  bsd          (new|revised|modified) bsd license
bsd-2-clause  bsd          (simplified|freebsd) bsd license
cc-by-nc-nd-4.0  attribution  creative commons attribution non ?commercial no ?deriv(ative)?s 4 0( international)?
cc-by-nc-nd-3.0  attribution  creative commons attribution non ?commercial no ?deriv(ative)?s 3 0( unported)?
cc-by-nc-sa-4.0  attribution  creative commons attribution non ?commercial share ?alike 4 0( international)?
cc-by-nc-sa-3.0  attribution  creative commons attribution non ?commercial share ?alike 3 0( unported)?
cc-by-nc-4.0  attribution  creative commons attribution non ?commercial 4 0( international)?
cc-by-nc-3.0  attribution  creative commons attribution non ?commercial 3 0( unported)?
cc-by-nd-4.0  attribution  creative commons attribution no ?deriv(ative)?s 4 0( international)?
cc-by-nd-3.0  attribution  creative commons attribution no ?deriv(ative)?s 3 0( unported)?
cc-by-sa-4.0  attribution  creative commons attribution share ?alike 4 0( international)?
cc-by-sa-3.0  attribution  creative commons attribution share ?alike 3 0( unported)?
cc-by-4.0     attribution  creative commons attribution 4 0( international)?
cc-by-3.0     attribution  creative commons attribution 3 0( unported)?
cc0-1.0       cc0          (creative commons )?cc0( 1 0)?( universal)?
"""

#: Names without a version, and the short forms people write.
NAMES = r"""
cc-by-nc-nd   cc           cc by nc nd( [1-4] [05])?
cc-by-nc-sa   cc           cc by nc sa( [1-4] [05])?
cc-by-nc      cc           cc by nc( [1-4] [05])?
cc-by-nd      cc           cc by nd( [1-4] [05])?
cc-by-sa      cc           cc by sa( [1-4] [05])?
cc-by-4.0     cc           cc by 4 0
cc-by-3.0     cc           cc by 3 0
cc-by-2.5     cc           cc by 2 5
cc-by-2.0     cc           cc by 2 0
cc-by-nc-nd   creativecommons  creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc      creativecommons  creativecommons org licenses by nc( [1-4] [05])?
cc-by-nd      creativecommons  creativecommons org licenses by nd( [1-4] [05])?
cc-by-sa      creativecommons  creativecommons org licenses by sa( [1-4] [05])?
cc-by         creativecommons  creativecommons org licenses by( [1-4] [05])?
cc0-1.0       creativecommons  creativecommons org publicdomain zero( 1 0)?
cc-by-nc-nd   attribution  creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa   attribution  creative commons attribution non ?commercial share ?alike
cc-by-nc      attribution  creative commons attribution non ?commercial
cc-by-nd      attribution  creative commons attribution no ?deriv(ative)?s
cc-by-sa      attribution  creative commons attribution share ?alike
cc-by         attribution  creative commons attribution
agpl          affero       gnu affero general public license
lgpl          lesser       gnu lesser general public license
lgpl          library      gnu library general public license
gfdl          documentation  gnu free documentation license
agpl-3.0      agpl         agpl( v)? v?3( 0)?
lgpl-3.0      lgpl         lgpl( v)? v?3( 0)?
lgpl-2.1      lgpl         lgpl( v)? v?2 1
gpl-3.0       gpl          gpl( version| v)? v?3( 0)?
gpl-3.0       gplv3        gplv3
gpl-2.0       gpl          gpl( version| v)? v?2( 0)?
gpl-2.0       gplv2        gplv2
agpl          agpl         agpl
lgpl          lgpl         lgpl
apache-2.0    apache       apache 2 0( license)?
apache-2.0    apache       www apache org licenses license 2 0
apache-2.0    asl          asl 2 0
mit           mit          mit expat license
mit           opensource   opensource org licenses mit( license php)?
bsd-3-clause  opensource   opensource org licenses bsd 3 clause
bsd-2-clause  opensource   opensource org licenses bsd 2 clause
gpl           gnu          www gnu org licenses gpl( html| txt)?
gpl-2.0       gnu          www gnu org licenses old licenses gpl 2 0( html| txt)?
lgpl          gnu          www gnu org licenses lgpl( html| txt)?
agpl          gnu          www gnu org licenses agpl( html| txt)?
mpl-2.0       mozilla      mozilla org mpl 2 0
mpl           mozilla      mozilla public license
epl           eclipse      eclipse public license
eupl          eupl         eupl
cddl          distribution  common development and distribution license
cpl           common       common public license
osl           open         open software license
afl           academic     academic free license
artistic      artistic     artistic license
bsd           bsd          bsd license
isc           isc          isc license
zlib          zlib         zlib( libpng)? license
x11           x11          x11 license
wtfpl         wtfpl        wtfpl
unlicense     unlicense    unlicense
ofl           ofl          sil ofl
postgresql    postgresql   postgresql license
python        python       python software foundation license
php-3.01      php          php license( version 3 01)?
ruby          ruby         ruby license
w3c           w3c          w3c software( notice and)? license
vim           vim          vim license
odbl-1.0      odbl         odbl( 1 0)?
odbl-1.0      database     open database license
odc-by-1.0    attribution  open data commons attribution license
pddl-1.0      dedication   public domain dedication and license
sspl-1.0      server       server side public license
busl-1.1      business     business source license( 1 1)?
elastic-2.0   elastic      elastic license( 2 0)?
public-domain  domain      (in|into|to) the public domain
"""

#: Licenses named by a tag such as "SPDX-License-Identifier: MIT"; the pattern follows from the label.
TAGGED = """
agpl-3.0-or-later agpl-3.0-only agpl-3.0 lgpl-3.0-or-later lgpl-3.0-only lgpl-3.0 lgpl-2.1-or-later lgpl-2.1-only lgpl-2.1
gpl-3.0-or-later gpl-3.0-only gpl-3.0 gpl-2.0-or-later gpl-2.0-only gpl-2.0 apache-2.0 apache-1.1 mit-0 mit bsd-4-clause
bsd-3-clause bsd-2-clause 0bsd isc zlib mpl-2.0 mpl-1.1 epl-2.0 epl-1.0 eupl-1.2 cddl-1.0 bsl-1.0 unlicense artistic-2.0
cc0-1.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nc-4.0 cc-by-nd-4.0 cc-by-sa-4.0 cc-by-4.0 ofl-1.1 ncsa postgresql wtfpl
"""


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


def parsed(lines: str, confidence: float) -> list[Rule]:
    return [Rule(*line.split(None, 2), confidence) for line in lines.strip().splitlines()]


def tag_rules() -> list[Rule]:
    plain = lambda label: label.replace("-", " ").replace(".", " ")
    return [Rule(label, "identifier", f"license identifier {plain(label)}", 1.0) for label in TAGGED.split()]


FAMILIES = parsed(PHRASES, 0.5)
RULES = [*tag_rules(), *parsed(SENTENCES, 0.95), *parsed(VERSIONED_NAMES, 0.8), *parsed(NAMES, 0.6), *FAMILIES]
