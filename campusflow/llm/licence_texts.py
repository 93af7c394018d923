"""Known licences: full texts, file headers and the usual one-line notices.

The longer texts lie as they are published in the folder ``licence_files``.
"""

from __future__ import annotations

from importlib.resources import files

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

ZERO_BSD = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
"""

ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_3_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""

BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Whole licences by their SPDX name, without title and copyright line.
TEXTS = {
    "MIT": MIT,
    "ISC": ISC + ISC_DISCLAIMER,
    "0BSD": ZERO_BSD + ISC_DISCLAIMER,
    "BSD-2-Clause": BSD_2 + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_2 + BSD_3_CLAUSE + BSD_DISCLAIMER,
}

#: Where the terms of a published text begin and end, without its title, the
#: publisher's address and what it says about its use.
TERMS = {
    "Apache-2.0": ("TERMS AND CONDITIONS FOR USE", "END OF TERMS AND CONDITIONS"),
    "GPL-1.0": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "GPL-2.0": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "GPL-3.0": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "LGPL-2.0": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "LGPL-2.1": ("Everyone is permitted", "END OF TERMS AND CONDITIONS"),
    "LGPL-3.0": ("Everyone is permitted", None),
    "MPL-1.1": ("1. Definitions.", "EXHIBIT A"),
    "MPL-2.0": ("1. Definitions", "Exhibit A - Source"),
    "CC0-1.0": ("Statement of Purpose", None),
    "GFDL-1.2": ("Everyone is permitted", "ADDENDUM: How to use"),
    "GFDL-1.3": ("Everyone is permitted", "ADDENDUM: How to use"),
    "Artistic-1.0-Perl": ("The intent of this document", None),
}

_GNU = {
    "GPL": ("GNU General Public License", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CC = {
    "CC-BY-4.0": "Attribution", "CC-BY-SA-4.0": "Attribution-ShareAlike", "CC-BY-NC-4.0": "Attribution-NonCommercial", "CC-BY-ND-4.0": "Attribution-NoDerivatives",
    "CC-BY-NC-SA-4.0": "Attribution-NonCommercial-ShareAlike", "CC-BY-NC-ND-4.0": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_headers(name: str, version: str) -> list[str]:
    may, by = "free software; you can redistribute it and/or modify it under the terms of", "as published by the Free Software Foundation"
    return [f"{may} the {name} {by}; either version {version} of the License", f"{may} the {name} {by}; version {version} of the License",
            f"{may} the {name} {by}; either version {version}, or (at your option) any later version",
            f"{may} the {name} {by}, version {version}", f"{may} the {name} version {version} {by}", f"{may} version {version} of the {name} {by}"]


#: What the headers of source files, and the texts themselves, say of a licence.
HEADERS = {
    "Apache-2.0": ['under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'],
    "MPL-1.1": ['subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License'],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file"],
    **{f"{short}-{version if '.' in version else version + '.0'}": _gnu_headers(name, version) for short, (name, versions) in _GNU.items() for version in versions},
    # Headers that end with "version 2" would also be found before ".1".
    "LGPL-2.0": [text for name in ("GNU Library General Public License", "GNU Lesser General Public License") for text in _gnu_headers(name, "2") if not text.endswith("version 2")],
    **{licence: [f"You accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License"] for licence, name in _CC.items()},
}

#: What notices call a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "0BSD": ["Zero-Clause BSD License", "0BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}

#: How notices begin; "the" may follow.
OPENINGS = [
    "Licensed under", "Released under", "Distributed under", "Published under", "Available under",
    "This work is licensed under", "This project is licensed under", "This software is licensed under",
    "This file is licensed under", "This text is licensed under", "This software is released under",
    "License:", "SPDX-License-Identifier:",
]


def published(licence: str) -> tuple[str, str]:
    """A licence's text as it is published, and its terms alone."""
    text = (files(__package__) / "licence_files" / f"{licence}.txt").read_text(encoding="utf-8")
    begin, end = TERMS[licence]
    first = text.index(begin)
    return text, text[first:text.index(end, first) if end else None]


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of all licences, headers and notices."""
    notices = [(licence, f"{opening} {article}{name}") for licence, names in NAMES.items() for name in names
               for opening in OPENINGS for article in ("", "the ", "a ")]
    titled = [(licence, f"{name}\n{TEXTS[licence]}") for licence, names in NAMES.items() if licence in TEXTS for name in names]
    long = [(licence, text) for licence in TERMS for text in published(licence)]
    headers = [(licence, text) for licence, texts in HEADERS.items() for text in texts]
    return [*TEXTS.items(), *titled, *long, *headers, *notices]
