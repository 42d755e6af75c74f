"""Wording of common licences and licence notices, by SPDX-like name.

A text gets the name of the wording closest to it. Licences of one family differ in a few
words, so each of them has its own wording here, for every form a notice comes in. Full texts
lie in the folder ``licences``, without the sample notices at their end.
"""

from __future__ import annotations

from importlib.resources import files

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

_MPL_1_NOTICE = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law."""

_GNU = [
    ("GPL", "General", ["1", "2", "3"]),
    ("LGPL", "Library General", ["2"]),
    ("LGPL", "Lesser General", ["2.1", "3"]),
    ("AGPL", "Affero General", ["3"]),
]

_GNU_NOTICES = [
    """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""",
    """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as
    published by the Free Software Foundation; version {version} of the License.""",
    """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
    version {version} as published by the Free Software Foundation.""",
    "This {work} is licensed under the GNU {kind} Public License, version {version}.",
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu_notices() -> list[tuple[str, str]]:
    out = []
    for name, kind, versions in _GNU:
        for version in versions:
            full_name = f"{name}-{version if '.' in version else version + '.0'}"
            out += [(full_name, notice.format(work=work, kind=kind, version=version))
                    for notice in _GNU_NOTICES for work in ("program", "library", "work")]
    return out + [(name, f"This work is licensed under the GNU {kind} Public License.") for name, kind, _ in _GNU]


def _creative_commons_notices() -> list[tuple[str, str]]:
    out = []
    for code, words in _CREATIVE_COMMONS.items():
        for version, suffix in _CREATIVE_COMMONS_VERSIONS.items():
            name = f"CC-{code}-{version}"
            spellings = [words]
            if "NoDerivatives" in words and version != "4.0":  # older versions shorten the word
                spellings.append(words.replace("Derivatives", "Derivs"))
            out.append((name, f"Licensed under CC {code} {version}."))
            for spelling in spellings:
                out += [(name, f"This work is licensed under a Creative Commons {spelling} {version} {suffix} License."),
                        (name, f"Licensed under the Creative Commons {spelling} {version} {suffix} License.")]
    return out


def _full_texts() -> list[tuple[str, str]]:
    folder = files(__package__) / "licences"
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


#: Several wordings may stand for one licence.
LICENCES: list[tuple[str, str]] = [
    ("MIT", _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", _ISC_GRANT),
    ("BSD", _BSD_GRANT),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", _MPL_NOTICE),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", _MPL_1_NOTICE),
    ("MPL-1.1", "This work is licensed under the Mozilla Public License, version 1.1."),
    ("Unlicense", _UNLICENSE),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all rights reserved", "All rights reserved."),
    *_gnu_notices(),
    *_creative_commons_notices(),
    *_full_texts(),
]
