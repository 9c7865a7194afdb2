"""Signatures of licence statements.

Patterns are matched against a text's lower-case words joined by single spaces, in which
punctuation is gone: "GPL-2.0" reads "gpl 2 0". Every licence name below is looked for in the
``FORMS``; ``NOTICES`` are sentences of the licence texts themselves.
"""

#: label, keyword, name: a text without the keyword is not searched for the name.
#: ``V`` stands for the words between a licence's name and its version.
LICENSES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "clause bsd", r"zero clause bsd"),
    ("afl-3", "academic free", r"academic free V3(?: 0)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero (?:general public license|gpl) V3(?: 0)?(?: only| or later)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?V3(?: 0)?(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache (?:software )?V1 1"),
    ("apache-2", "apache", r"apache (?:software )?V2(?: 0)?"),
    ("apsl-2", "apple public", r"apple public source V2(?: 0)?"),
    ("artistic-1", "artistic", r"artistic V1 0"),
    ("artistic-2", "artistic", r"artistic V2(?: 0)?"),
    ("beerware", "beer", r"beer ?ware"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|(?:4|four) clause bsd|original bsd)"),
    ("bsl-1", "boost", r"boost software(?: V1 0)?"),
    ("bsl-1", "bsl", r"bsl 1 0"),
    ("busl-1.1", "business source", r"business source(?: V1 1)?"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("cc-by", "cc by", r"cc by(?! (?:nc|nd|sa))"),
    ("cc-by", "creative commons", r"creative commons attribution(?! (?:non|no|share))"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?! (?:nd|sa))"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?! (?:no|share))"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc0", "creative commons", r"creative commons zero(?: 1 0)?"),
    ("cddl-1", "common development", r"common development and distribution(?: V1 [01])?"),
    ("cddl-1", "cddl", r"cddl(?: V1 [01])?"),
    ("cecill-2", "cecill", r"cecill(?: [bc])?(?: 2 [01])?"),
    ("cpl-1", "common public", r"common public V1(?: 0)?"),
    ("ecl-2", "educational community", r"educational community(?: V2 0)?"),
    ("elastic-2", "elastic", r"elastic V2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public V1(?: 0)?"),
    ("epl-1", "epl", r"epl V1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public V2(?: 0)?"),
    ("epl-2", "epl", r"epl V2(?: 0)?"),
    ("eupl-1.2", "european union", r"european union public(?: V1 [12])?"),
    ("eupl-1.2", "eupl", r"eupl(?: V1 [12])?"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation(?: V1 [123])?"),
    ("gfdl-1.3", "gfdl", r"gfdl(?: V1 [123])?"),
    ("gpl-2", "general public", r"(?:gnu )?general public V2(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?V2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public V3(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?V3(?: 0)?(?: only| or later)?"),
    ("isc", "isc", r"isc"),
    ("lgpl-2.1", "general public", r"(?:gnu )?(?:lesser|library) general public V2(?: [01])?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?V2(?: [01])?(?: only| or later)?"),
    ("lgpl-3", "general public", r"(?:gnu )?lesser general public V3(?: 0)?(?: only| or later)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?V3(?: 0)?(?: only| or later)?"),
    ("libpng", "libpng", r"libpng"),
    ("lppl-1.3", "lppl", r"lppl(?: V1 3c?)?"),
    ("mit", "mit", r"mit(?: x11| expat)?"),
    ("mit-0", "mit", r"(?:mit 0|mit no attribution)"),
    ("mpl-1.1", "mozilla", r"mozilla public V1 [01]"),
    ("mpl-1.1", "mpl", r"mpl V1 [01]"),
    ("mpl-2", "mozilla", r"mozilla public V2(?: 0)?"),
    ("mpl-2", "mpl", r"mpl V2(?: 0)?"),
    ("ms-pl", "microsoft public", r"microsoft public"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal"),
    ("mulan-2", "mulan", r"mulan (?:permissive software|psl) ?V2(?: 0)?"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl-1", "open database", r"open database(?: V1 0)?"),
    ("odbl-1", "odbl", r"odbl(?: V1 0)?"),
    ("odc-by-1", "odc by", r"odc by(?: V1 0)?"),
    ("ofl-1.1", "sil", r"sil (?:open font|ofl)(?: V1 [01])?"),
    ("openrail", "rail", r"(?:creativeml |bigscience )?(?:open )?(?:open)?rail(?: [ms]+)?"),
    ("openssl", "openssl", r"openssl"),
    ("osl-3", "open software", r"open software V3(?: 0)?"),
    ("pddl-1", "pddl", r"pddl(?: V1 0)?"),
    ("php-3", "php", r"php V3(?: 01?)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf-2", "python software", r"python software foundation(?: V2(?: 0)?)?"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("sspl-1", "server side public", r"server side public(?: V1(?: 0)?)?"),
    ("sspl-1", "sspl", r"sspl(?: V1(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1", "universal permissive", r"universal permissive(?: V1 0)?"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c(?: software)?(?: notice and)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
]
VERSION_WORDS = r"(?:public )?(?:licen[sc]e )?(?:version |v ?)?"

#: (priority, certainty, form): the lower the number, the higher the priority
FORMS = [
    (1, 1.0, r"spdx license identifier (?:the )?{name}"),
    (1, 0.95, r"(?:dual |re)?(?:licen[sc]ed|released|distributed|published|available|provided|offered|shared) (?:\S+ )?under (?:both )?(?:an? |the )?(?:terms of (?:the )?)?{name}(?: licen[sc]e)?"),
    (2, 0.8, r"(?:subject to|governed by|under|licen[sc]e(?: is| type)?) (?:an? |the )?(?:terms of (?:the )?)?{name}(?: licen[sc]e)?"),
    (3, 0.5, r"{name} (?:public |style |type )?licen[sc]e"),
]

#: (label, a word it has, certainty, sentence), all of the highest priority after the statements
NOTICES = [
    ("mit", "hereby", 0.9, r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "purpose", 0.9, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "purpose", 0.9, r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("bsd", "redistribution", 0.7, r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", 0.8, r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", 0.9, r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "apache", 1.0, r"you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("gpl", "redistribute", 0.8, r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", 0.8, r"you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "redistribute", 0.8, r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2", "mozilla", 1.0, r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsl-1", "boost", 1.0, r"distributed under the boost software license version 1 0"),
    ("zlib", "express", 0.8, r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", 1.0, r"this is free and unencumbered software released into the public domain"),
    ("public-domain", "domain", 0.8, r"(?:dedicated|released|placed|put) (?:in|to|into) the public domain"),
    ("cc0", "waived", 0.8, r"has waived all copyright and related or neighboring rights"),
    ("proprietary", "reserved", 0.6, r"all rights reserved"),
    ("no-redistribution", "permission", 0.7, r"may not be (?:reproduced|copied|redistributed)[a-z ]{0,40} without (?:prior )?(?:written )?permission"),
]

#: label: phrase. These are always reported, whatever else is found around them.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Every signature needs one of these, so most texts are passed over after a plain search.
TRIGGERS = ("licen", " under ", " subject to ", " governed by ", " cc ", " public domain ", " hereby granted ", " rights reserved ", " this software ", " permission ", " redistribution ", " waived ")


def signatures() -> list[dict]:
    """All rules: ``label, keyword, priority, certainty, phrase, pattern``."""
    rules = [dict(label=k, keyword=p, priority=0, certainty=1.0, phrase=True, pattern=p) for k, p in PHRASES.items()]
    for label, keyword, certainty, pattern in NOTICES:
        rules.append(dict(label=label, keyword=keyword, priority=1, certainty=certainty, phrase=False, pattern=pattern))
    for label, keyword, name in LICENSES:
        name = name.replace("V", VERSION_WORDS)
        for priority, certainty, form in FORMS:
            rules.append(dict(label=label, keyword=keyword, priority=priority, certainty=certainty, phrase=False, pattern=form.format(name=name)))
    return rules
