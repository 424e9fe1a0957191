"""Signature rules for detecting public licenses and rights reservations.

Patterns match normalised text, with words joined by single spaces: "Apache-2.0" becomes
``apache 2 0`` and a URL becomes ``gnu org licenses gpl``. Each pattern must start with a keyword
or a group of alternative keywords.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_LEADING_KEYWORDS = re.compile(r"(?:(\w+)|\((\w+(?:\|\w+)+)\))(?= |\( |$)")


@dataclass(frozen=True)
class Rule:
    """A regular expression over normalised words, with its label and confidence score (0 to 1)."""

    label: str
    pattern: str
    confidence: float

    @property
    def keywords(self) -> list[str]:
        """The keywords that a match can start with."""
        match = _LEADING_KEYWORDS.match(self.pattern)
        if not match:
            raise ValueError(
                f"the pattern {self.pattern!r} doesn't start with a keyword"
            )
        return (match[1] or match[2]).split("|")


def _build_rules(confidence: float, *signatures: tuple[str, str]) -> tuple[Rule, ...]:
    """Build rules, expanding "license" to both spellings and ``~`` to an optional version prefix."""
    return tuple(
        Rule(
            label,
            re.sub(r"(?<= )license", "licen[cs]e", pattern).replace(
                "~", "(version |v ?)?"
            ),
            confidence,
        )
        for label, pattern in signatures
    )


# Phrases from license texts and standard headers.
_TEXT_RULES = _build_rules(
    0.99,
    (
        "ofl",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "permission is hereby granted free of charge to any person obtaining a copy of the unicode",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organi[sz]ation obtaining",
    ),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "isc",
        "permission to use copy modify and( or)? distribute this software for any purpose with or without",
    ),
    (
        "hpnd",
        "permission to use copy modify (and )?distribute (and sell )?this software and its documentation",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("gfdl", "permission is granted to copy distribute and or modify this document"),
    (
        "bsd-4-clause",
        "advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-3-clause",
        r"neither the name of( \S+){1,8} nor the names of its contributors may be used",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation( asf)? under one or more contributor",
    ),
    ("unlicense", "unencumbered software released into the public domain"),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted",
    ),
    ("cc0", "waived all copyright and related or neighbou?ring rights"),
    ("beerware", "buy me a beer in return"),
    ("json", "software shall be used for good not evil"),
    ("public-domain", "disclaims copyright to this source code"),
)

# License URLs.
_URL_RULES = _build_rules(
    0.97,
    ("cc-by-nc-nd", "creativecommons org licenses by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org (publicdomain mark|licenses publicdomain)"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl", "gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)"),
    ("gfdl", "gnu org (licenses|copyleft)( old licenses)? fdl"),
    ("gpl", "gnu org (licenses|copyleft)( old licenses)? gpl"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org licenses license 1 1"),
    ("mit", "opensource org licenses? mit"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org licenses? bsd (2 clause|license)"),
    ("isc", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla org( en us)? mpl 2 0"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost org license 1 0"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
    ("ogl", "nationalarchives gov uk doc open government license"),
    ("ofl", "sil org ofl"),
    ("unlicense", "unlicense org"),
    ("lppl", "latex project org lppl"),
    ("gutenberg", "gutenberg org( policy)? license"),
)

# License names. Within a family, the more specific name comes first.
_NAME_RULES = _build_rules(
    0.9,
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv\w*"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons attribution non ?commercial"),
    ("cc-by-nd", r"creative commons attribution no ?deriv\w*"),
    ("cc-by-sa", "creative commons attribution share ?alike"),
    ("cc-by-nc", "creative commons attribution pas d.utilisation commerciale"),
    ("cc-by-sa", "creative commons attribution partage dans les m.mes conditions"),
    ("cc-by-nd", "creative commons attribution pas de modification"),
    (
        "cc-by-nc",
        "creative commons namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-sa",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nd", "creative commons namensnennung keine bearbeitung(en)?"),
    ("cc-by-nc", "creative commons (atribuci.n|reconocimiento) no ?comercial"),
    ("cc-by-sa", "creative commons (atribuci.n|reconocimiento) compartir ?igual"),
    (
        "cc-by-nd",
        "creative commons (atribuci.n|reconocimiento) sin ?(obra ?)?derivadas?",
    ),
    (
        "cc-by",
        "creative commons (attribution|namensnennung|atribuci.n|reconocimiento|attribuzione)",
    ),
    ("cc0", "creative commons (zero|cc0|public domain dedication)"),
    ("cc0", "cc0 (1 0( universal)?( public domain dedication)?|license|public domain)"),
    ("cc-by-nc-nd", "cc by (nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc by (nc sa|sa nc)"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by", "cc by [1-4] [05]"),
    ("agpl-3.0", "affero (general public license|gpl) ~3"),
    ("agpl", "affero (general public license|gpl)"),
    ("lgpl-3.0", "lesser (general public license|gpl) ~3"),
    ("lgpl-2.1", "lesser (general public license|gpl) ~2 1"),
    ("lgpl-2.0", "(lesser|library) general public license ~2"),
    ("lgpl", "(lesser|library)( gnu)? general public license( ~[23])?"),
    (
        "gpl-3.0",
        "gnu general public license as published by the free software foundation (either )?~3",
    ),
    (
        "gpl-2.0",
        "gnu general public license as published by the free software foundation (either )?~2",
    ),
    ("gpl-3.0", "gnu (general public license|gpl)( gpl)? ~3"),
    ("gpl-2.0", "gnu (general public license|gpl)( gpl)? ~2"),
    ("gpl-1.0", "gnu (general public license|gpl)( gpl)? ~1"),
    ("gpl", "gnu ((general )?public license|gpl)"),
    ("gpl", "licence publique g.n.rale( gnu)?"),
    ("gpl", "licencia p.blica general( de gnu)?"),
    ("gfdl-1.3", "gnu (free documentation license|fdl) ~1 3"),
    ("gfdl-1.2", "gnu (free documentation license|fdl) ~1 2"),
    ("gfdl", "gnu (free documentation license|fdl|lizenz f.r freie dokumentation)"),
    ("apache-2.0", "apache (software |public )?license ~2( 0)?"),
    ("apache-2.0", "apache ~2( 0)? licensed?"),
    ("apache-1.1", "apache (software )?license ~1 1"),
    ("apache", "apache (software )?licensed?"),
    ("mit-0", "mit (no attribution|0 license)"),
    ("mit", "mit (x11 |expat |style |open source )?licensed?"),
    ("mit", "(expat|x11) license"),
    (
        "mit",
        "(licensed|released|distributed|available) under (the terms of )?(the )?mit(?! 0| no )",
    ),
    ("mit", "spdx license identifier mit(?! 0)"),
    ("0bsd", "bsd zero clause"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-3-clause", "(3|three) clause bsd( license)?"),
    ("bsd-2-clause", "(2|two) clause bsd( license)?"),
    ("bsd-3-clause", "(new|revised|modified) bsd license"),
    ("bsd-2-clause", "simplified bsd license"),
    ("bsd-2-clause", "freebsd license"),
    ("bsd", "bsd (style |like )?licensed?"),
    ("isc", "isc licensed?"),
    ("mpl-2.0", "mozilla public license ~2( 0)?"),
    ("mpl-1.1", "mozilla public license ~1 1"),
    ("mpl", "mozilla public license"),
    ("npl", "netscape public license"),
    ("epl-2.0", "eclipse public license ~2( 0)?"),
    ("epl-1.0", "eclipse public license ~1( 0)?"),
    ("epl", "eclipse public license"),
    ("bsd-3-clause", "eclipse distribution license"),
    ("cddl", "common development and distribution license"),
    ("cpal", "common public attribution license"),
    ("cpl", "common public license"),
    ("ipl", "ibm public license"),
    ("eupl", "european union public license"),
    ("cecill-b", "cecill b"),
    ("cecill-c", "cecill c"),
    ("cecill", "cecill (free software )?license"),
    ("artistic-2.0", "artistic license ~2( 0)?"),
    ("artistic-1.0", "artistic license ~1( 0)?"),
    ("artistic", "(perl|clarified) artistic license"),
    ("artistic", "same terms as perl itself"),
    ("bsl-1.0", "boost software license"),
    ("zlib", "zlib (libpng )?license"),
    ("libpng", "libpng license"),
    ("psf", "python software foundation license"),
    ("php", "php license ~3"),
    ("ruby", "ruby (s )?license"),
    ("postgresql", "postgresql license"),
    ("openssl", "(openssl|ssleay) license"),
    ("openldap", "openldap public license"),
    ("ncsa", "ncsa open source license"),
    ("afl", "academic free license"),
    ("osl", "open software license"),
    ("ecl", "educational community license"),
    ("upl", "universal permissive license"),
    ("ms-pl", "microsoft (public|permissive) license"),
    ("ms-rl", "microsoft reciprocal license"),
    ("apsl", "apple public source license"),
    ("spl", "sun public license"),
    ("zpl", "zope public license"),
    ("erlpl", "erlang public license"),
    ("rpl", "reciprocal public license"),
    ("nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat (public )?license"),
    ("lppl", "latex project public license"),
    ("mulanpsl", "mulan (permissive software license|psl)"),
    ("blueoak", "blue oak model license"),
    ("w3c", "w3c (software|document)( and document)?( notice and)? license"),
    ("unicode", "unicode (inc )?license"),
    ("ofl", "open font license"),
    ("ufl", "ubuntu font license"),
    ("cern-ohl", "cern (open hardware license|ohl)"),
    ("solderpad", "solderpad hardware license"),
    ("odbl", "open database license"),
    ("odc-by", "open data commons attribution license"),
    ("pddl", "public domain dedication (and )?license"),
    ("cdla-sharing", "community data license agreement sharing"),
    ("cdla-permissive", "community data license agreement permissive"),
    ("ogl", "open government license"),
    ("open-parliament", "open parliament license"),
    ("opl", "open publication license"),
    ("open-game", "open gam(e|ing) license"),
    ("etalab", "licence ouverte"),
    ("dl-de", "datenlizenz deutschland"),
    ("nlod", "norwegian license for open government data"),
    ("fal", "free art license"),
    ("fal", "licence art libre"),
    ("gutenberg", "gutenberg (tm )?license"),
    ("sspl", "server side public license"),
    ("busl", "business source license"),
    ("elastic", "elastic license"),
    ("fsl", "functional source license"),
    (
        "polyform",
        "polyform (noncommercial|small business|shield|perimeter|strict|free trial|internal use)",
    ),
    ("commons-clause", "commons clause (license|restriction)"),
    ("hippocratic", "hippocratic license"),
    ("openrail", "(creativeml|bigscience|bigcode) (open ?)?rail"),
    ("unlicense", "(licensed|released|distributed) under the unlicense"),
)

# Short identifiers, which also appear in texts that only discuss licenses.
_IDENTIFIER_RULES = _build_rules(
    0.75,
    ("agpl-3.0", "agpl ~3"),
    ("agpl-3.0", "(agplv3|agpl3)"),
    ("lgpl-3.0", "lgpl ~3"),
    ("lgpl-3.0", "(lgplv3|lgpl3)"),
    ("lgpl-2.1", "lgpl ~2 1"),
    ("lgpl-2.1", "(lgplv2|lgpl2) 1"),
    ("lgpl", "(lgpl|lgplv2)"),
    ("gpl-3.0", "gpl ~3"),
    ("gpl-3.0", "(gplv3|gpl3)"),
    ("gpl-2.0", "gpl ~2"),
    ("gpl-2.0", "(gplv2|gpl2)"),
    ("gpl", "gpl licensed?"),
    ("gfdl", "gfdl (~1 [123]|licensed?)"),
    ("apache-2.0", "(identifier|license|licence) apache 2( 0)?"),
    ("isc", "(identifier|license|licence) isc"),
    ("unlicense", "(identifier|license|licence) unlicense"),
    ("zlib", "(identifier|license|licence) zlib"),
    ("mpl-2.0", "mpl ~2 0"),
    ("mpl-1.1", "mpl ~1 1"),
    ("epl-2.0", "epl ~2 0"),
    ("epl-1.0", "epl ~1 0"),
    ("eupl", "eupl ~1 [012]"),
    ("cddl", "cddl ~1 [01]"),
    ("bsl-1.0", "bsl 1 0"),
    ("busl", "busl 1 1"),
    ("sspl", "sspl ~1"),
    ("ofl", "ofl ~1 [01]"),
    ("odbl", "odbl"),
    ("odc-by", "odc by"),
    ("0bsd", "0bsd"),
    ("wtfpl", "wtfpl"),
)

# Statements that grant or reserve rights without naming a license.
_STATEMENT_RULES = _build_rules(
    0.7,
    ("public-domain", "(released|placed|dedicated) (in|into|to) the public domain"),
    (
        "public-domain",
        "(work|file|code|image|text|software) is (hereby )?in the public domain",
    ),
    ("public-domain", "public domain (mark|dedication)"),
    ("cc", "creative commons (license|lizenz)"),
    (
        "cc",
        "(licence|licencia|licenza) creative commons(?! attrib| atribuci| reconocimiento| zero| cc0)",
    ),
    (
        "no-mining",
        r"mining( \S+){0,6} (is|are) (expressly |strictly )?(reserved|prohibited) by the rights? ?holder",
    ),
    (
        "no-mining",
        "text and data mining (rights )?(is |are )?(expressly )?(reserved|prohibited)",
    ),
    (
        "no-mining",
        "(may|must|shall) not be used (to train|for training) (ai|artificial intelligence|machine)",
    ),
    (
        "non-commercial",
        "(noncommercial|non)( commercial)?(?<=commercial) (use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial use is (strictly )?(prohibited|forbidden|not (permitted|allowed))",
    ),
    ("proprietary", "proprietary (and )?confidential"),
    ("proprietary", "confidential (and )?proprietary"),
    ("proprietary", "end user license agreement"),
    (
        "reserved",
        r"(unauthorized|unauthorised) (copying|reproduction|distribution)( \S+){0,8} prohibited",
    ),
    (
        "reserved",
        r"(reproduced|republished|redistributed)( \S+){0,12} without( \S+){0,3} (permission|consent)",
    ),
    ("reserved", "published broadcast rewritten or redistributed"),
    ("reserved", "alle rechte vorbehalten"),
    ("reserved", "nachdruck (verboten|nur mit genehmigung)"),
    ("reserved", "tous droits r.serv.s"),
    ("reserved", "reproduction interdite"),
    ("reserved", "todos los derechos reservados"),
    ("reserved", "reservados todos los derechos"),
    ("reserved", "todos os direitos reservados"),
    ("reserved", "tutti i diritti (sono )?riservati"),
    ("reserved", "alle rechten voorbehouden"),
    ("reserved", "alle rettigheder forbeholdes"),
    ("reserved", "alla r.ttigheter f.rbeh.llna"),
    ("reserved", "kaikki oikeudet pid.tet..n"),
    ("reserved", "wszelkie prawa zastrze.one"),
    ("reserved", "minden jog fenntartva"),
    ("reserved", "(Все|все) права защищены"),
)

SIGNATURE_RULES = (
    *_TEXT_RULES,
    *_URL_RULES,
    *_NAME_RULES,
    *_IDENTIFIER_RULES,
    *_STATEMENT_RULES,
)

# Three broad phrases that are reported at every occurrence, even inside a more specific notice.
BASE_RULES = (
    Rule("cc-by", "cc by", 0.6),
    Rule("gpl", "general public license", 0.8),
    Rule("reserved", "all rights reserved", 0.8),
)
