"""Notices and file headers by which texts name their licence, and the whole terms of common licences."""

from importlib.resources import files

_UNDER = {
    "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "ISC": "Released under the ISC License.",
    "Zlib": "Released under the zlib License.",
    "BSL-1.0": "Released under the Boost Software License, Version 1.0.",
    "BSD": "Released under the BSD License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-1.1": "Licensed under the Mozilla Public License, Version 1.1.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "EPL-1.0": "Licensed under the Eclipse Public License, Version 1.0.",
    "EPL-2.0": "Licensed under the Eclipse Public License, Version 2.0.",
    "GPL-1.0": "Licensed under the GNU General Public License, version 1.",
    "GPL-2.0": "Licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3.",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3.",
    "LGPL-2.0": "Licensed under the GNU Library General Public License, version 2.",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3.",
    "CC0-1.0": "Licensed under CC0 1.0.",
}
_COMMONS = [f"BY{terms} {version}" for terms in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")]

NOTICES = {
    **{f"{name} notice": text for name, text in _UNDER.items()},
    **{f"CC-{terms.replace(' ', '-')} notice": f"Licensed under CC {terms}." for terms in _COMMONS},
}

_GNU = {
    "GPL-1.0": "General Public License 1",
    "GPL-2.0": "General Public License 2",
    "GPL-3.0": "General Public License 3",
    "AGPL-3.0": "Affero General Public License 3",
    "LGPL-2.0": "Library General Public License 2",
    "LGPL-2.1": "Lesser General Public License 2.1",
    "LGPL-3.0": "Lesser General Public License 3",
}

HEADERS = {
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
        for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0 header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    **{
        f"{name} header": f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        {title.rsplit(" ", 1)[0]} as published by the Free Software Foundation, either version {title.rsplit(" ", 1)[1]} of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
        for name, title in _GNU.items()
    },
}

#: Whole terms by licence, without the preambles and instructions around them.
TERMS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted((files("wellspark.llm") / "licenses").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}

TEMPLATES = NOTICES | HEADERS | TERMS

#: Words that tell licences apart, besides the digits of their versions.
NAMING_WORDS = frozenset("apache mit isc zlib boost bsd mozilla eclipse gnu general affero library lesser cc cc0 sa nd nc".encode().split())
