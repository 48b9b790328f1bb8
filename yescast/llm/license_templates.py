"""Standard notice templates for widely used licenses."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive. A notice whose wording deviates from its template is classified as unknown.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "unknown", "reserved")


class Template(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier, if there is one."""

    license: str
    terms: str
    text: str


def _make_gnu_templates(spdx_id: str, name: str, version: str) -> list[Template]:
    header = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or "
        "(at your option) any later version."
    )
    return [
        Template(
            spdx_id,
            "copyleft",
            f"licensed under the GNU {name} Public License, version {version}",
        ),
        Template(f"{spdx_id}-or-later", "copyleft", header),
    ]


def _make_creative_commons_templates(
    code: str, name: str, terms: str
) -> list[Template]:
    variants = (
        f"licensed under CC {code} 4.0",
        f"licensed under a Creative Commons {name} 4.0 International License",
    )
    return [Template(f"CC-{code}-4.0", terms, text) for text in variants]


_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

TEMPLATES = (
    Template("MIT", "permissive", "released under the MIT License"),
    Template(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    Template(
        "Apache-2.0", "permissive", "licensed under the Apache License, Version 2.0"
    ),
    Template(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    Template(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ),
    Template(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *_make_gnu_templates("GPL-2.0", "General", "2"),
    *_make_gnu_templates("GPL-3.0", "General", "3"),
    *_make_gnu_templates("LGPL-3.0", "Lesser General", "3"),
    *_make_gnu_templates("AGPL-3.0", "Affero General", "3"),
    Template(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *_make_creative_commons_templates("BY", "Attribution", "permissive"),
    *_make_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_make_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_make_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    Template("CC0-1.0", "public_domain", "CC0 1.0 Universal Public Domain Dedication"),
    Template(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", "reserved", "All rights reserved."),
)

# Every template contains one of these cue keywords; only the surrounding text is scanned.
CUE_PATTERN = (
    "licen[sc]e|copyright|rights\\s+reserved|public\\s+domain|permission|redistribut"
)

# Words that can be added to or removed from a notice without changing its meaning.
NEUTRAL_WORDS = frozenset(
    "a an the this is are of under terms license licensed released distributed published available provided "
    "version v international work software program library code file".split()
)
