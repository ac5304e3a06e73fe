"""Default license notices for ``find_licenses``."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """Reference text that identifies a license. Licenses in a ``family`` have similar wording.

    A nonzero ``lead_in`` marks a clause that this license adds to another license in its family.
    Matches of the other license within ``lead_in`` words before the clause are suppressed.
    """

    license: str
    family: str
    text: str
    lead_in: int = 0


# Common one-line mentions and standard paragraphs of each license, keyed by SPDX identifier.
_NOTICE_TEXTS = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "ISC": (
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    "MPL-2.0": (
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "EPL-2.0": ("Eclipse Public License 2.0",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
}

# The opening shared by both BSD licenses, and the third clause, which starts about 80 words later.
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_BSD_THIRD_CLAUSE = (
    "nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission"
)
_BSD = (
    Notice("BSD-2-Clause", "BSD", "BSD 2-Clause License"),
    Notice("BSD-2-Clause", "BSD", _BSD_OPENING),
    Notice("BSD-3-Clause", "BSD", "BSD 3-Clause License"),
    Notice("BSD-3-Clause", "BSD", _BSD_THIRD_CLAUSE, lead_in=85),
)

# Names and versions used to generate the GNU and Creative Commons notices.
_GNU = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_GNU_PARAGRAPH = (
    "you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License"
)
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def standard_notices() -> list[Notice]:
    """Return common software and content license notices, SPDX tags and "All rights reserved"."""
    notices = [
        Notice(name, name, text)
        for name, texts in _NOTICE_TEXTS.items()
        for text in texts
    ]
    notices += _BSD
    for spdx_prefix, name, versions in _GNU:
        for version in versions:
            short_version = version.removesuffix(".0")
            texts = f"{name}, version {short_version}", _GNU_PARAGRAPH.format(
                name=name, version=short_version
            )
            notices += [
                Notice(f"{spdx_prefix}-{version}", "GNU", text) for text in texts
            ]
    for kind in _CC_KINDS:
        name = "-".join(_CC_ELEMENTS[element] for element in kind.split("-"))
        for version in _CC_VERSIONS:
            texts = f"CC {kind} {version}", f"Creative Commons {name} {version}"
            notices += [Notice(f"CC-{kind}-{version}", "CC", text) for text in texts]
    families = {notice.license: notice.family for notice in notices}
    spdx_tags = [
        Notice(name, family, f"SPDX-License-Identifier: {name}")
        for name, family in families.items()
    ]
    return [
        *notices,
        *spdx_tags,
        Notice("proprietary", "proprietary", "All rights reserved"),
    ]
