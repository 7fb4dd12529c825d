"""Wordings of license notices: whole texts, standard headers and sentences that name a license."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

#: Words of each whole text in ``license_texts`` that similar licenses lack or that are rare.
WHOLE_TEXTS = {
    "0BSD": ("fee", "disclaims", "tortious"),
    "AGPL-3.0": ("affero", "remotely", "propagate"),
    "Apache-2.0": ("contributor", "contributory", "sublicense"),
    "BSD-2-Clause": ("redistributions", "binary", "disclaimer"),
    "BSD-3-Clause": ("redistributions", "binary", "endorse"),
    "BSD-4-Clause": ("redistributions", "advertising", "acknowledgement"),
    "BSL-1.0": ("transmit", "executable", "processor"),
    "CC0-1.0": ("affirmer", "waiver"),
    "GPL-2.0": ("gnu", "sublicense", "interchange"),
    "GPL-3.0": ("gnu", "propagate", "convey"),
    "ISC": ("fee", "disclaims", "appear"),
    "LGPL-2.0": ("gnu", "library", "linking"),
    "LGPL-2.1": ("gnu", "lesser", "linking"),
    "LGPL-3.0": ("gnu", "lesser", "minimal"),
    "MIT": ("hereby", "sublicense", "substantial"),
    "MIT-0": ("hereby", "sublicense", "furnished"),
    "MPL-2.0": ("covered", "secondary", "contributor"),
    "Unlicense": ("unencumbered", "perpetuity"),
    "X11": ("hereby", "substantial", "advertising"),
    "Zlib": ("misrepresented", "altered"),
}

#: Names by which short notices call a license; the first word that isn't a number is looked for.
NAMES = [
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("MIT", "MIT License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", "2-Clause BSD License"),
    ("BSD-2-Clause", "Simplified BSD License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "3-Clause BSD License"),
    ("BSD-3-Clause", "New BSD License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "MPL 2.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("EUPL-1.2", "European Union Public Licence, Version 1.2"),
    ("EUPL-1.2", "EUPL, Version 1.2"),
]
#: Identifiers that stand for a license by themselves. Those of the GNU licenses are made below.
IDENTIFIERS = (
    "0BSD", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC0-1.0", "EPL-1.0", "EPL-2.0",
    "EUPL-1.2", "ISC", "MIT", "MIT-0", "MPL-2.0", "Unlicense", "X11", "Zlib",
)
_GNU = [
    ("GPL", "", ("1", "2", "3")),
    ("LGPL", "Lesser ", ("2", "2.1", "3")),
    ("LGPL", "Library ", ("2", "2.1", "3")),
    ("AGPL", "Affero ", ("3",)),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_REACH = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

_APACHE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
    " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless"
    " required by applicable law or agreed to in writing, software distributed under the License is distributed on an"
    " \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the"
    " specific language governing permissions and limitations under the License"
)
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
_MOZILLA_COPY = (
    ". If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0"
)
_GNU_TERMS = "This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
_GNU_ONLY = (
    " version {version} as published by the Free Software Foundation",
    " as published by the Free Software Foundation, version {version} of the License",
)
_GNU_LATER = (
    " as published by the Free Software Foundation, either version {version} of the License, or (at your option) any"
    " later version"
)
_GNU_WARRANTY = (
    ". This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the"
    " implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You"
    " should have received a copy of the {name} along with this program. If not, see https://www.gnu.org/licenses"
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files, to deal in the Software without restriction"
)
_PUBLIC_DOMAIN = (
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"
)
#: Every legal code of version 4.0 names its license in this sentence.
_CC_ACCEPTANCE = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of"
    " this Creative Commons {name} 4.0 International Public License"
)


def _named(license_id: str, name: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Short notices that call the license by a name."""
    words = name.replace(",", "").replace("-", " ").split()
    telling = [w.lower() for w in words if w not in ("License", "Public", "Version", "Software", "International", "Unported", "Generic")]
    naming = (*sorted(telling, key=lambda w: w[0].isdigit()), "under")
    for start in ("under", "Licensed under the", "Released under the", "This work is licensed under the", "under the terms of the"):
        yield license_id, f"{start} {name}", naming


def _identified(license_id: str, *endings: str) -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Short notices that call the license by its identifier."""
    for ending in ("", *endings):
        words = f"{license_id}{ending}".lower().split("-")
        naming = tuple(sorted(words, key=lambda w: w[0].isdigit()))
        yield license_id, f"SPDX-License-Identifier: {license_id}{ending}", (*naming, "identifier")
        yield license_id, f"Licensed under {license_id}{ending}", (*naming, "licensed", "under")
        yield license_id, f"Licensed under the {license_id}{ending} license", (*naming, "licensed", "under")
        yield license_id, f"{license_id}{ending} licensed", (*naming, "licensed")


def known_notices() -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """License, wording and naming words of every notice."""
    folder = files(__package__) / "license_texts"
    for license_id, naming in WHOLE_TEXTS.items():
        yield license_id, (folder / f"{license_id}.txt").read_text("utf-8").strip(" \n\f.!>/"), naming
    for license_id, name in NAMES:
        yield from _named(license_id, name)
    for license_id in IDENTIFIERS:
        yield from _identified(license_id)
    yield "Apache-2.0", _APACHE, ("apache", "2.0", "compliance")
    yield "MPL-2.0", _MOZILLA, ("mozilla", "2.0")
    yield "MPL-2.0", _MOZILLA + _MOZILLA_COPY, ("mozilla", "2.0")
    yield "MIT", _MIT_GRANT, ("hereby", "granted", "charge")
    yield "CC0-1.0", _PUBLIC_DOMAIN, ("waived", "neighboring")
    for short, kind, versions in _GNU:
        name = f"GNU {kind}General Public License"
        telling = ("gnu", *kind.lower().split(), "general")
        for version in versions:
            license_id = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield from _named(license_id, f"{name}, Version {version}")
            if kind != "Library ":
                yield from _identified(license_id, "-only", "-or-later")
            if kind != "Library ":
                for called in (f"{short} Version {version}", f"GNU {short} Version {version}", f"{short}v{version}", f"GNU {short}v{version}"):
                    yield from _named(license_id, called)
            for rest in (*_GNU_ONLY, _GNU_LATER):
                for header in (_GNU_TERMS + rest, _GNU_TERMS + rest + _GNU_WARRANTY):
                    yield license_id, header.format(name=name, version=version), (*telling, version)
    for short, name in _CREATIVE_COMMONS.items():
        for version, reach in _REACH.items():
            long = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            license_id = f"CC-{short}-{version}"
            for called in (f"CC {short} {version}", f"{long} {version} {reach}", f"Creative Commons {long} {version} {reach} License"):
                yield from _named(license_id, called)
            yield from _identified(license_id)
        yield f"CC-{short}-4.0", _CC_ACCEPTANCE.format(name=name), ("creative", *name.lower().split("-"), "4.0")
