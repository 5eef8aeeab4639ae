"""The license notices that are searched for: license texts, file headers, short forms and SPDX tags."""

from __future__ import annotations

import pkgutil
from itertools import product

# Notices that license texts ask to be put in files, and characteristic parts of short licenses.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    "ISC-permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-notice": (
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF "
        "ANY KIND, either express or implied."),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"),
    "LGPL-notice": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "AGPL-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    "Zlib-permission": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions"),
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "All-rights-reserved": "All rights reserved.",
}

# Names that follow "under the" in short notices. A version belongs to the name: the longest counts.
NAMES = {
    "MIT": ["MIT License", "MIT Licence", "Expat License"],
    "ISC": ["ISC License", "ISC Licence"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "New BSD License",
            "Simplified BSD License", "Modified BSD License", "3-Clause BSD License", "2-Clause BSD License"],
    "Apache": ["Apache License", "Apache Software License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache-2.0 License",
                   "Apache 2.0 License"],
    "MPL": ["Mozilla Public License", "MPL"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL": ["Eclipse Public License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License"],
    "Unlicense": ["Unlicense"],
}
for _short, _long in (("GPL", "General"), ("LGPL", "Lesser General"), ("AGPL", "Affero General")):
    _names = [f"GNU {_long} Public License", f"GNU {_short}", _short]
    NAMES[_short] = _names
    for _version in {"GPL": ("2", "3"), "LGPL": ("2.1", "3"), "AGPL": ("3",)}[_short]:
        NAMES[f"{_short}-{_version if '.' in _version else _version + '.0'}"] = [
            name + form.format(_version) for name in _names
            for form in (", version {}", " version {}.0", " v{}", " {}.0", "v{}", "-{}.0", " {}")]

VERBS = ["", "licensed ", "released ", "distributed ", "available ", "published ", "provided "]
LINKS = ["under ", "under the ", "under a ", "under an ", "under the terms of the "]

# Creative Commons licenses go by their names alone.
COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
           "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

SPDX = ["MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later",
        "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0",
        "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0", "EPL-2.0",
        "BSL-1.0", "Zlib", "Unlicense", "CC0-1.0", "0BSD", "Artistic-2.0"]

TEXTS = ["Apache-2.0", "Artistic-1.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]


def wordings() -> list[tuple[str, str]]:
    """``(license, wording)`` of everything known. Whole texts are named with ``-text`` behind the license."""
    out = list(NOTICES.items())
    out += [(license_, verb + link + name) for license_, names in NAMES.items()
            for verb, link, name in product(VERBS, LINKS, names)]
    for code, name in COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            out += [(f"CC-{code}-{version}", lead + form) for lead in ("", "licensed under ") for form in (
                f"CC {code} {version}", f"Creative Commons {name} {version}", f"Creative Commons {code} {version}")]
    out += [("CC0-1.0", form) for form in ("CC0 1.0 Universal", "Creative Commons Zero v1.0", "under CC0 1.0")]
    for tag in [*SPDX, *(f"CC-{code}-{version}" for code in COMMONS for version in ("3.0", "4.0"))]:
        plain = tag.removesuffix("-only").removesuffix("-or-later")
        out.append((plain, f"SPDX-License-Identifier: {tag}"))
    for name in TEXTS:
        out.append((f"{name}-text", pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()))
    return out
