"""Signatures of software, data and font licenses, written for texts that are words joined by single spaces.

Words are in lower case and without punctuation: ``Apache-2.0`` reads ``apache 2 0``. In a pattern ``#`` stands for
an optional "version" or "v". Labels are SPDX identifiers in lower case, without a version where none is given.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A signature: it can only match a text that has all ``gate`` words. Rules of a lower rank go first."""

    label: str
    kind: str
    gate: tuple[str, ...]
    pattern: str
    rank: int
    confidence: float


#: Short names that readers take for the license itself, whatever stands around them: label and phrase.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: License names: label, a word that every match has, pattern of the name.
NAMES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero", r"(?:bsd )?zero clause bsd(?: license)?"),
    ("afl-3.0", "academic", r"academic free license(?: #3 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license #3(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?#3(?: 0)?(?: or later| only)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license #1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?(?:license )?#2(?: 0)?(?: license)?"),
    ("apsl-2.0", "apple", r"apple public source license(?: #[12] [0-2])?"),
    ("artistic-2.0", "artistic", r"(?:perl )?artistic license #2(?: 0)?"),
    ("artistic-1.0", "artistic", r"(?:perl |clarified )?artistic license(?: #1 0)?"),
    ("beerware", "beerware", r"beerware(?: license)?"),
    ("beerware", "beer", r"beer ware license"),
    ("blueoak-1.0.0", "oak", r"blue oak model license(?: #?1 0 0)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd(?: license)?|bsd 2 clause(?: license)?|(?:2|two) clause bsd(?: license)?)"),
    ("bsd-2-clause", "freebsd", r"freebsd license"),
    ("bsd-3-clause", "bsd", r"(?:(?:new|revised|modified) bsd(?: license)?|bsd 3 clause(?: license)?|(?:3|three) clause bsd(?: license)?)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd(?: license)?|bsd 4 clause(?: license)?|(?:4|four) clause bsd(?: license)?)"),
    ("bsl-1.0", "boost", r"boost software license(?: #1 0)?"),
    ("busl-1.1", "business", r"business source license(?: #1 1)?"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative", r"creative commons zero(?: #1 0)?(?: universal)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] 0)?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1-4] 0)?(?: international| unported| generic)?(?: license)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] 0)?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: [1-4] 0)?(?: international| unported| generic)?(?: license)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] 0)?"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] 0)?(?: international| unported)?(?: license)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: [1-4] 0)?(?: international| unported| generic)?(?: license)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?(?: international| unported)?(?: license)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] 0)?(?: international| unported)?(?: license)?"),
    ("cddl-1.0", "cddl", r"cddl(?: #1 [01])?"),
    ("cddl-1.0", "distribution", r"common development and distribution license(?: #1 [01])?"),
    ("cecill-2.1", "cecill", r"cecill(?: b| c)?(?: #2(?: [01])?)?(?: license)?"),
    ("cpal-1.0", "cpal", r"cpal(?: #1 0)?"),
    ("cpal-1.0", "attribution", r"common public attribution license(?: #1 0)?"),
    ("cpl-1.0", "common", r"common public license(?: #1 0)?"),
    ("ecl-2.0", "educational", r"educational community license(?: #[12] 0)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: #?2(?: 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: #1 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license #2(?: 0)?"),
    ("eupl-1.2", "eupl", r"eupl(?: #1 [12])?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?: #1 [12])?"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation license(?: #1 [1-3])?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gpl", "gnu", r"gnu general public license"),
    ("gpl-1.0", "general", r"(?:gnu )?general public license #1(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license #2(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl #2(?: 0)?(?: or later| only)?"),
    ("gpl-2.0", "gplv2", r"(?:gnu )?gplv2"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license #3(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl #3(?: 0)?(?: or later| only)?"),
    ("gpl-3.0", "gplv3", r"(?:gnu )?gplv3"),
    ("hpnd", "historical", r"historical permission notice and disclaimer"),
    ("ijg", "jpeg", r"independent jpeg group license"),
    ("ipl-1.0", "ibm", r"ibm public license(?: #1 0)?"),
    ("isc", "isc", r"isc license"),
    ("json", "json", r"json license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license(?: #2(?: 0)?)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license #2 1(?: or (?:any )?later(?: version)?| only)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl #2 1(?: or later| only)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license #3(?: 0)?(?: or (?:any )?later(?: version)?| only)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl #3(?: 0)?(?: or later| only)?"),
    ("libpng", "libpng", r"libpng license"),
    ("lppl-1.3c", "latex", r"latex project public license(?: #1 3[ac]?)?"),
    ("mit", "expat", r"expat license"),
    ("mit", "mit", r"mit(?: x11| expat| style)? license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: #1 [01])?"),
    ("mpl-2.0", "mozilla", r"mozilla public license #2(?: 0)?"),
    ("mpl-2.0", "mpl", r"mpl #2(?: 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source license"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database license(?: #1 0)?"),
    ("odc-by-1.0", "commons", r"open data commons attribution license(?: #1 0)?"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: #1 [01])?"),
    ("openssl", "openssl", r"openssl license"),
    ("osl-3.0", "open", r"open software license(?: #[1-3] [01])?"),
    ("pddl-1.0", "dedication", r"public domain dedication and license(?: #1 0)?"),
    ("php-3.01", "php", r"php license(?: #3 0[01]?)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf-2.0", "python", r"python software foundation license(?: #2(?: 0)?)?"),
    ("public-domain", "domain", r"(?:dedicated to|released into|placed in) the public domain"),
    ("ruby", "ruby", r"ruby license"),
    ("sspl-1.0", "server", r"server side public license(?: #1(?: 0)?)?"),
    ("unicode", "unicode", r"unicode license(?: agreement)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal", r"universal permissive license(?: #1 0)?"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license"),
    ("wtfpl", "wtfpl", r"wtfpl(?: #2)?"),
    ("x11", "x11", r"x11 license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", r"zope public license(?: #[12] [01])?"),
]

#: Sentences of the license texts themselves: label, a word that every match has, pattern.
TEXTS = [
    ("agpl-3.0", "affero", r"gnu affero general public license version 3 19 november 2007"),
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2.0", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("artistic-2.0", "artistic", r"everyone is permitted to copy and distribute verbatim copies of this license document .{0,400}artistic license"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1.0", "executable", r"machine executable object code generated by a source language processor"),
    ("cc0-1.0", "waives", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("epl-2.0", "eclipse", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("gpl", "redistribute", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "warranty", r"this program is distributed in the hope that it will be useful but without any warranty"),
    ("gpl-2.0", "general", r"either version 2 of the license or at your option any later version"),
    ("gpl-3.0", "general", r"either version 3 of the license or at your option any later version"),
    ("isc", "disclaims", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("lgpl", "redistribute", r"this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "noninfringement", r"the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license version 1 1"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
]

_GRANT = (r"(?:licensed|released|distributed|published|available|provided|offered|covered|shared|redistribute it) under (?:the )?"
          r"(?:(?:terms|conditions)(?: and conditions)? of (?:the )?)?")


def standard_rules() -> list[Rule]:
    """Every signature: identifiers in file headers, license texts, grants under a named license, names, phrases."""
    tags = {label: label.replace("-", " ").replace(".", " ") for label, _, _ in NAMES}
    rules = [Rule(label, "tag", ("spdx", words.split(" ")[0]), f"spdx license identifier {words}(?: only| or later)?", 1, 1.0)
             for label, words in tags.items()]
    rules += [Rule(label, "text", (gate,), pattern, 2, 0.95) for label, gate, pattern in TEXTS]
    rules += [Rule(label, "grant", ("under", gate), f"{_GRANT}{pattern}", 3, 0.9) for label, gate, pattern in NAMES]
    rules += [Rule(label, "name", (gate,), pattern, 4, 0.6) for label, gate, pattern in NAMES]
    rules += [Rule(label, "phrase", tuple(phrase.split(" ")), phrase, 5, 0.5) for label, phrase in PHRASES]
    return [rule._replace(pattern=rule.pattern.replace("#", r"(?:version |v ?)?")) for rule in rules]
